"""A grammar for abusive clauses, composed from five weighted finite-state transducers.

A clause is represented as a sequence of word classes. The first two transducers rewrite their matches to weighted abuse
or threat symbols. The next two subtract weight for negation and reported speech, and the last adds weight when abuse
targets a person. A clause's score is the weight of its path through the composed transducer.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cache, reduce

# Word classes, followed by the three output symbols for matches.
SYMBOLS = range(28)
(
    OTHER,
    INSULT,
    EPITHET,
    LOADED_EPITHET,
    INTENSIFIER,
    INTENT,
    ADVICE,
    URGING,
    VIOLENCE,
    KILLING,
    YOU,
    THIRD_PERSON,
    YOURSELF,
    POSSESSIVE,
    KIN,
    SPEAKER,
    COPULA,
    ARTICLE,
    PARTICLE,
    NEGATION,
    OPINION,
    REPORT,
    QUOTE,
    PAUSE,
    END,
    ABUSE,
    STRONG_ABUSE,
    THREAT,
) = SYMBOLS

# Built-in English word classes. Unlike an insult, an epithet is harmless unless it describes a person. Unlike KILLING
# verbs, VIOLENCE verbs also have everyday uses. The tokenizer splits on apostrophes, so "ll", "re", "s", "t" and
# "ve" represent contractions.
WORD_CLASSES = {
    INSULT: "asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot idiots imbecile jackass moron morons "
    "scumbag",
    EPITHET: "clown coward creep disgusting dumb filth fool freak garbage loser losers parasite pathetic pig scum "
    "stupid trash ugly useless vermin worthless",
    INTENSIFIER: "absolute bloody complete damn fucking total utter",
    INTENT: "going gonna ll shall wanna want will would",
    ADVICE: "hope ought should",
    URGING: "go please",
    VIOLENCE: "burn choke drown hang hurt punch shoot",
    KILLING: "kill lynch murder stab strangle torture",
    YOU: "you",
    THIRD_PERSON: "he her him she them they",
    YOURSELF: "yourself yourselves",
    POSSESSIVE: "his their your",
    KIN: "brother children daughter face family father husband kids mother sister son wife",
    SPEAKER: "i we",
    COPULA: "am are be been being is look looks re s seem seems sound sounds was were",
    ARTICLE: "a an the",
    PARTICLE: "all already also always even ever had have just now only quite really so still such that to too ve very",
    NEGATION: "cannot hardly neither never no nobody nor not t",
    OPINION: "believe call calling consider say saying think thinks",
    REPORT: "alleged called calls claimed posted quoted reported said says shouted told wrote yelled",
    QUOTE: '" « » “ ” „',
    PAUSE: ", : – — ，",
}
# Every pattern requires a word from one of these classes.
TRIGGERS = (INSULT, EPITHET, LOADED_EPITHET, VIOLENCE, KILLING)
CLAUSE_ENDS = ".!?;\n…。！？"

_WEIGHTS = {ABUSE: 1.0, STRONG_ABUSE: 1.5, THREAT: 2.5, EPITHET: 0.0}
_AIMED_WEIGHT = 1.0
_REPORTED_SPEECH_FACTOR = 0.25
# Number of words for which an intent or target stays in scope.
_CONTEXT_WINDOW = 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with initial state 0. Weights are summed along a path."""

    arcs: list[list[tuple[int, int, float]]]
    """Transition table of (next state, output symbol, weight), indexed by state and input symbol."""

    @classmethod
    def of(
        cls,
        initial_state: Hashable,
        transition: Callable[..., tuple[Hashable, int, float]],
    ) -> "Transducer":
        """Build a transducer by tabulating ``transition`` over all reachable states.

        ``transition`` maps (state, symbol) to (next state, output symbol, weight).
        """
        state_ids = {initial_state: 0}
        states = [initial_state]
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer that applies ``other`` to this transducer's output."""

        def composed_transition(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer.of((0, 0), composed_transition)

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the total path weight for the input ``symbols``."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied to a clause."""
    return [
        Transducer.of(None, _insult_transition),
        Transducer.of((0, True, ()), _threat_transition),
        Transducer.of(None, _negation_transition),
        Transducer.of((False, None), _reported_speech_transition),
        Transducer.of((0, 0, None), _target_transition),
    ]


@cache
def clause_grammar() -> Transducer:
    """Compose the cascade into a single transducer that makes one transition per word."""
    return reduce(Transducer.compose, build_cascade())


def _update_context_window(remaining: int, is_match: bool) -> int:
    return _CONTEXT_WINDOW if is_match else max(remaining - 1, 0)


def _insult_transition(before: int | None, symbol: int) -> tuple[Hashable, int, float]:
    """Match ``INTENSIFIER? INSULT``, as in "utter moron".

    An epithet learned to be abusive on its own also counts as an insult, except after an article or possessive, as in
    "the trash".
    """
    if symbol == LOADED_EPITHET:
        symbol = EPITHET if before in (ARTICLE, POSSESSIVE) else INSULT
    if symbol == INSULT:
        output = STRONG_ABUSE if before == INTENSIFIER else ABUSE
        return None, output, _WEIGHTS[output]
    return symbol if symbol in (INTENSIFIER, ARTICLE, POSSESSIVE) else None, symbol, 0.0


def _threat_transition(
    state: tuple[int, bool, tuple], symbol: int
) -> tuple[Hashable, int, float]:
    """Match ``INTENT ... VIOLENCE target`` or a command, as in "going to hurt your family" and "go kill yourself".

    "will kill it", "will hang your coat", "you will hurt yourself" and "hang them up" have no qualifying target.
    """
    intent_window, is_command, target_classes = state
    if symbol in target_classes and symbol != POSSESSIVE:
        return (0, False, ()), THREAT, _WEIGHTS[THREAT]
    if symbol in (VIOLENCE, KILLING):
        targets_others = intent_window > 0 or (is_command and symbol == KILLING)
        target_classes = (YOU, THIRD_PERSON, POSSESSIVE) * targets_others + (
            YOURSELF,
        ) * is_command
    else:
        target_classes = (KIN,) if symbol in target_classes else ()
    is_command = symbol in (ADVICE, URGING, QUOTE, PAUSE) or (
        is_command and symbol in (PARTICLE, INTENSIFIER)
    )
    intent_window = (
        intent_window
        if symbol == PAUSE
        else _update_context_window(intent_window, symbol in (INTENT, ADVICE))
    )
    return (intent_window, is_command, target_classes), symbol, 0.0


def _negation_transition(scope: int | None, symbol: int) -> tuple[Hashable, int, float]:
    """Cancel a match within the scope of a negation, as in "not a big idiot" and "would never call you a fool".

    The scope ends at a pause or at an unknown word outside adjective position, so "nobody likes idiots" still matches.
    Direct address, as in "no you idiot", is not negated either. Within the scope, the state is the last relevant class.
    """
    if symbol == NEGATION:
        return NEGATION, symbol, 0.0
    is_direct_address = scope == YOU and symbol in _WEIGHTS
    if (
        scope is None
        or is_direct_address
        or symbol in (PAUSE, END)
        or (symbol == OTHER and scope != ARTICLE)
    ):
        return None, symbol, 0.0
    if symbol in _WEIGHTS:
        return NEGATION if symbol == EPITHET else None, OTHER, -_WEIGHTS[symbol]
    next_states = {
        ARTICLE: ARTICLE,
        OPINION: OPINION,
        REPORT: OPINION,
        INTENSIFIER: scope,
    }
    return (
        next_states.get(
            symbol, YOU if symbol == YOU and scope != OPINION else NEGATION
        ),
        symbol,
        0.0,
    )


def _reported_speech_transition(
    state: tuple[bool, int | None], symbol: int
) -> tuple[Hashable, int, float]:
    """Down-weight matches in quotations or reported speech (after "she said", but not "I said")."""
    is_quoted, attribution = state
    is_quoted ^= symbol == QUOTE
    if attribution == REPORT or (symbol == REPORT and attribution != SPEAKER):
        attribution = REPORT
    elif symbol != PARTICLE:
        attribution = SPEAKER if symbol == SPEAKER else None
    if (is_quoted or attribution == REPORT) and symbol in _WEIGHTS:
        return (
            (is_quoted, attribution),
            OTHER,
            (_REPORTED_SPEECH_FACTOR - 1) * _WEIGHTS[symbol],
        )
    return (is_quoted, attribution), symbol, 0.0


# Transitions for phrases that describe a person: state (last relevant class) -> next word's class -> next state.
_DESCRIPTION_TRANSITIONS = {
    POSSESSIVE: {KIN: THIRD_PERSON},
    THIRD_PERSON: {COPULA: COPULA, PARTICLE: THIRD_PERSON},
    YOU: {COPULA: COPULA, PARTICLE: THIRD_PERSON, INTENSIFIER: YOU},
    COPULA: {COPULA: COPULA, PARTICLE: COPULA, INTENSIFIER: COPULA, ARTICLE: ARTICLE},
    ARTICLE: {OTHER: COPULA, PARTICLE: COPULA, INTENSIFIER: COPULA},
}


def _target_transition(
    state: tuple[int, int, int | None], symbol: int
) -> tuple[Hashable, int, float]:
    """Add weight for abuse near a pronoun, or for an epithet that describes a person.

    Matches "you are trash", but not "they took the trash".
    """
    target_window, abuse_window, phrase_state = state
    if symbol == PAUSE:
        return (target_window, abuse_window, None), symbol, 0.0
    is_abuse = symbol in (ABUSE, STRONG_ABUSE)
    is_target = symbol in (YOU, THIRD_PERSON, YOURSELF)
    describes_person = symbol == EPITHET and phrase_state in (YOU, COPULA, ARTICLE)
    phrase_state = (
        symbol
        if symbol in (YOU, THIRD_PERSON, POSSESSIVE)
        else _DESCRIPTION_TRANSITIONS.get(phrase_state, {}).get(symbol)
    )
    if describes_person or (target_window and is_abuse) or (abuse_window and is_target):
        return (_CONTEXT_WINDOW, 0, phrase_state), symbol, _AIMED_WEIGHT
    return (
        (
            _update_context_window(target_window, is_target),
            _update_context_window(abuse_window, is_abuse),
            phrase_state,
        ),
        symbol,
        0.0,
    )
