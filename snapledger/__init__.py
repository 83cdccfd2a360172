"""Change data capture for a registry of postgraduate programmes that is published as full snapshots.

Each dated snapshot is cleaned and compared with the previous one. Changes are recorded in a ledger, and
reports, listings and audits are computed from that ledger and the snapshot archive.
"""

__version__ = "0.1.0"
