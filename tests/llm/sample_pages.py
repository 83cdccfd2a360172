"""Hand-written, synthetic web pages in various layouts, each paired with its expected main-content blocks."""

SEMANTIC = (
    """<!DOCTYPE html><html><head><title>Tides | Coast News</title><style>p { color: red }</style></head><body>
    <a class="skip-link" href="#main">Skip to content</a>
    <header><h1><a href="/">Coast News</a></h1><p>All the news from the shore since 1921</p>
      <nav><ul><li><a href="/a">World</a><li><a href="/b">Sport</a><li><a href="/c">Weather</a></ul></nav></header>
    <div id="cookieConsent">We use cookies to improve your experience. By continuing to browse you agree to our use of
      cookies as described in our policy. <button>Accept</button></div>
    <main id="main"><article>
      <h1>Spring tides flood the harbour</h1>
      <p>The highest tide of the year covered the quay on Monday morning, and <a href="/f">ferries</a> stayed in port
         until the water had gone down again.</p>
      <aside><h3>Read next</h3><p>Why the moon matters more than the wind, and what the tables do not tell.</p></aside>
      <h2>What comes next</h2>
      <p>Engineers will raise the wall by half a metre&nbsp;&mdash; if the council finds the money.</p>
      <div class="ad-slot">Waterproof boots from 29 euros, this week only, in all our shops along the coast.</div>
      <ul><li>Sandbags are free.</li><li>The car park stays closed.</li></ul>
      <blockquote><p>&ldquo;We have seen worse,&rdquo; said the harbour master.</p></blockquote>
      <footer>Filed under <a href="/t">tides</a> and <a href="/h">harbour</a></footer>
    </article>
    <section id="comments"><h2>2 comments</h2>
      <article><p>I have lived here for forty years and have never seen the water come up so far. The council should
        have acted long ago, as everyone told them at the time.</p></article>
      <article><p>My cellar is full again, and nobody answers the telephone at the town hall.</p></article>
      <form><label>Your comment</label><textarea>Type here</textarea><button>Post</button></form></section></main>
    <footer><p>&copy; Coast News. All rights reserved.</p></footer>
    <script>var p = "<p>no</p>";</script></body></html>""",
    [
        "Spring tides flood the harbour",
        "The highest tide of the year covered the quay on Monday morning, and ferries stayed in port until the water "
        "had gone down again.",
        "What comes next",
        "Engineers will raise the wall by half a metre — if the council finds the money.",
        "Sandbags are free.",
        "The car park stays closed.",
        "“We have seen worse,” said the harbour master.",
    ],
)

BLOG_WITH_LONG_COMMENTS = (
    """<body class="single has-sidebar"><div id="page" class="site">
    <div id="masthead"><div class="site-title"><a href="/">Crumb</a></div><div>A blog about bread</div></div>
    <div class="mainmenu"><a href="/">Home</a> | <a href="/r">Recipes</a> | <a href="/a">About</a></div>
    <div class="content-sidebar-wrap"><div id="primary">
      <div class="post hentry category-rye tag-social"><h2 class="entry-title">A quick rye loaf</h2>
        <div class="entry-content"><p>Mix flour, water and salt.</p><p>Wait overnight, then bake it <em>hot</em>.</p>
          <div class="sharedaddy share"><h3>Share this:</h3><a href="/m">Mail</a> <a href="/p">Print</a></div>
        </div></div>
      <div class="comments-area"><h3>Thoughts</h3><ol class="commentlist">"""
    + """<li><div class="comment-author">Ana says:</div><div class="comment-content"><p>I tried this three times, and
      each time it came out flatter than before, until I found that my oven runs forty degrees colder than it claims.
      Now it works perfectly, and the whole family asks for it every weekend.</p></div></li>"""
    * 8
    + """</ol></div></div>
    <div id="secondary" class="widget-area"><h3>About me</h3><p>I am a retired teacher who bakes every day and writes
      about it on most of them, in a small kitchen with a view of the hills.</p></div></div>
    <div id="colophon">Proudly made by hand</div></div>""",
    [
        "A quick rye loaf",
        "Mix flour, water and salt.",
        "Wait overnight, then bake it hot.",
    ],
)

OPAQUE_CLASS_NAMES = (
    """<div class="a1"><div class="b7"><a href="/">Inicio</a> <a href="/n">Noticias</a> <a href="/d">Deportes</a></div>
    <div class="c3"><div class="d9"><h1>El río vuelve a su cauce</h1>
      <p>Tras dos semanas de lluvias, el nivel del río bajó ayer por primera vez y los vecinos pudieron volver.</p>
      <p>Los daños en los campos son grandes, aunque todavía nadie se atreve a ponerles una cifra.</p>
      <p>Habrá ayudas.</p></div>
    <div class="e2"><h3>Lo más leído</h3><ul><li><a href="/1">Cierra el puente viejo por obras hasta el verano</a></li>
      <li><a href="/2">El equipo gana en casa</a></li><li><a href="/3">Sube el pan</a></li></ul></div></div>
    <div class="f5">© 2020 Diario del Valle · <a href="/l">Aviso legal</a> · <a href="/c">Contacto</a></div></div>""",
    [
        "El río vuelve a su cauce",
        "Tras dos semanas de lluvias, el nivel del río bajó ayer por primera vez y los vecinos pudieron volver.",
        "Los daños en los campos son grandes, aunque todavía nadie se atreve a ponerles una cifra.",
        "Habrá ayudas.",
    ],
)

TABLE_LAYOUT = (
    """<HTML><BODY><TABLE><TR><TD><A HREF=a.htm>Home</A><BR><A HREF=b.htm>Engines</A><BR><A HREF=c.htm>Guest book</A>
    <TD><H1>My steam engine</H1><FONT SIZE=2>I found it in a barn in 1987, under a heap of straw,<BR>and it took me
    eleven years to get it running.<BR><BR>The boiler is new, but every other part is the one that left the works.
    </TABLE><CENTER><A HREF=m.htm>Write to me</A></CENTER>""",
    [
        "My steam engine",
        "I found it in a barn in 1987, under a heap of straw, and it took me eleven years to get it running.",
        "The boiler is new, but every other part is the one that left the works.",
    ],
)

MANUAL_INSIDE_A_FORM = (
    """<form id="form1" method="post"><input type="hidden" name="state" value="x">
    <div role="navigation"><ul><li><a href="/">Docs</a></li><li><a href="/i">Install</a></li><li>Options</li></ul></div>
    <div role="main"><h1>Options</h1><p>Every option can be given on the command line or in the settings file.</p>
      <pre>tool --depth   3
    --quiet</pre>
      <table><tr><th>Name<th>Default<tr><td>depth<td>1</table>
      <figure><img src="x.png" alt="not text"><figcaption>The settings dialog</figcaption></figure>
      <p hidden>Not shown.<p style="display: none">Nor this.<p>Unknown options are an error &lt;since 2.0&gt;.</div>
    <div role="contentinfo">Built on 3 May. Licensed to everyone.</div></form>""",
    [
        "Options",
        "Every option can be given on the command line or in the settings file.",
        "tool --depth 3 --quiet",
        "Name",
        "Default",
        "depth",
        "1",
        "The settings dialog",
        "Unknown options are an error <since 2.0>.",
    ],
)

CJK_PAGE = (
    """<div class="header"><a href="/">首页</a><a href="/n">新闻</a></div><div class="notice">本站今晚维护。</div>
    <div class="article"><h1>山里的小学</h1><p>学校只有十二个学生和一位老师。</p><p>每天早上，他们一起走过吊桥。</p>
    <div class="newsletter"><p>订阅我们的邮件，每周收到新的故事。</p><form><input><button>订阅</button></form></div></div>
    <div class="sidebar"><p>这是关于本站的一段很长的介绍文字，它比正文的任何一段都要长得多，但它并不是正文。</p></div>""",
    ["山里的小学", "学校只有十二个学生和一位老师。", "每天早上，他们一起走过吊桥。"],
)

WITHOUT_ARTICLE = (
    """<header><a href="/">Shop</a></header><nav><a href="/a">Hats</a> <a href="/b">Coats</a></nav>
    <footer>All prices include tax. Delivery takes three days.</footer>""",
    [],
)

BARE_FRAGMENT = (
    "<h1>Note</h1><p>First &amp; foremost.<p>Second.",
    ["Note", "First & foremost.", "Second."],
)

SAMPLE_PAGES = {
    "semantic": SEMANTIC,
    "blog": BLOG_WITH_LONG_COMMENTS,
    "unnamed": OPAQUE_CLASS_NAMES,
    "table": TABLE_LAYOUT,
    "manual": MANUAL_INSIDE_A_FORM,
    "unspaced": CJK_PAGE,
    "no_article": WITHOUT_ARTICLE,
    "bare": BARE_FRAGMENT,
}

# Minimal pages with few extraction signals. Blocks starting with KEEP are main content; each ~ stands for filler text.
SMALL_PAGES = [
    "<p>KEEP</p>",
    "<h1>KEEP</h1>",
    "<ul><li>KEEP a<li>KEEP b</ul>",
    "<body>KEEP<footer>drop</footer></body>",
    "<footer>drop</footer>",
    "<aside><p>drop ~~~~~~~~~</p></aside>",
    "<header>drop</header><p>KEEP</p>",
    "<header><h1>drop</h1></header><article><h2>KEEP</h2><p>KEEP ~</p></article>",
    "<article><header><h1>KEEP</h1></header><p>KEEP ~</p><footer>drop</footer></article>",
    "<article><p>KEEP</p><aside><p>drop ~~~~~~~~~</p></aside></article>",
    "<article><p>KEEP</p><div class=comments><p>drop ~~~~~~<p>drop ~~~~~~</div></article>",
    "<article><p>KEEP</p><form>drop</form></article>",
    "<article><p>KEEP ~<p><a href=x>KEEP a paragraph that is one link</a><p>KEEP ~</article>",
    "<article class=commentary><h1>KEEP</h1><p>KEEP ~<h2 id=related-work>KEEP</h2><p>KEEP ~</article>",
    "<div id=header>drop</div><div id=content><p>KEEP</div><div id=sidebar>drop ~~</div><div id=footer>drop</div>",
    "<nav><a href=a>drop</a></nav><div class=ad>drop ~</div><article></article><footer>drop ~</footer>",
    "<nav><ul><li><a href=a>drop</a></ul><article><h1>KEEP, though the menu never ends</h1><p>KEEP ~~</article>",
    "<article><h1>KEEP</h1><p>KEEP ~<p>KEEP ~<h2>drop</h2><div class=comment><b>drop</b><p>drop ~</div></article>",
    "<main><h1>KEEP</h1><p>KEEP ~<p>KEEP ~<h3>drop</h3><ol class=commentlist><li><p>drop ~<li><p>drop ~</ol></main>",
    "<article><h1>KEEP</h1><p>KEEP ~<p>KEEP ~<h2>drop</h2><ul class=related><li><a href=x>drop</a></ul></article>",
    "<article><h1>KEEP</h1><p>KEEP ~<p>KEEP ~<h3>drop</h3><form><p><label>drop</label><input></form></article>",
    "<article><h1>KEEP</h1><p>KEEP ~<h2>KEEP</h2><div class=ad>drop ~</div><p>KEEP ~<p>KEEP ~</article>",
    "<article><h1>KEEP</h1><p>KEEP ~</p><ins class=adsbygoogle>drop this</ins><p>KEEP ~</article>",
    "<article><h1>KEEP</h1><p>KEEP ~~<div aria-hidden=true><p>drop ~</div><p>KEEP ~~</article>",
    "<div aria-hidden=true><article><h1>KEEP</h1><p>KEEP ~<p>KEEP ~</article></div><div role=dialog>drop ~</div>",
]
