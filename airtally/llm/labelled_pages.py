"""Made-up page skeletons, labelled by hand, from which the main text model learns.

``data-main="0"`` marks an element that is not part of the article, with all
it holds. Everything else belongs to the article or encloses it.
"""

PAGES = [
    """<html><body><nav data-main="0"><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>
    <article><h1>Title of the piece</h1><p>A first paragraph with many words in it, as articles have.</p>
    <p>Short one.</p><blockquote>Quoted words of somebody else.</blockquote><p>More text follows in this paragraph.</p></article>
    <footer data-main="0">&copy; site, all rights reserved</footer></body></html>""",
    """<html><body><header data-main="0"><a>Site</a><div class="logo"><a>Logo</a></div></header><div class="ad" data-main="0">Buy now, great offers today</div>
    <main><article><header><h1>Headline</h1><p class="byline">By an author</p></header><section><h2>Part</h2><p>Text of the part, long enough to read for a while.</p>
    <ul><li>First point made here</li><li>Second point made here</li></ul></section></article></main>
    <aside data-main="0"><h3>Related</h3><ul><li><a>Another story</a></li></ul></aside><footer data-main="0"><p>Contact and imprint</p></footer></body></html>""",
    """<html><body><div id="header" class="header" data-main="0"><a>Home</a></div><div id="menu" class="menu navbar" data-main="0"><a>One</a><a>Two</a></div>
    <div id="content" class="content"><div class="post entry"><h1>Title</h1><div class="entry-content body text"><p>The text of the post with several words in one line.</p><p>Next.</p><pre>code sample line</pre></div></div>
    <div id="comments" class="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>I think this is a great article, thanks for writing it.</p></div><form><p>Leave a reply</p><label>Name</label></form></div></div>
    <div id="sidebar" class="sidebar" data-main="0"><div class="widget"><p>About this site and its many authors.</p></div></div><div id="footer" class="footer" data-main="0"><p>Copyright</p></div></body></html>""",
    """<html><body><div class="cookie notice banner" data-main="0"><p>We use cookies to improve your experience on this site.</p><button>Accept</button></div>
    <div class="wrapper container"><div class="advert ads sponsored promo" data-main="0"><p>Sponsored: the best product you can get this year.</p></div><div class="main article story"><h2>Headline</h2><p>Paragraph with a good number of ordinary words in it.</p><div>A plain block of text with enough words to matter.</div>
    <table><tr><td>Cell of a table</td><td>12</td></tr></table></div><section class="comments" data-main="0"><ol><li class="comment reply"><p>First! I do not agree with what is said here.</p></li></ol></section>
    <div class="newsletter subscribe signup" data-main="0"><form><p>Get our newsletter every week</p></form></div></div></body></html>""",
    """<html><body><p>Only text stands on this page, in plain paragraphs without classes.</p><p>Second one.</p><h2>Heading</h2><p>Third paragraph of text, with more words than the second.</p></body></html>""",
    """<html><body>Text that stands directly in the page without any elements around it.</body></html>""",
    """<html><body><div><div><h1>Title</h1><div><p>Nested blocks with text inside and nothing that names them.</p><dl><dt>Term</dt><dd>What the term means, in words.</dd></dl></div></div>
    <div class="share social" data-main="0"><a>Tweet</a><a>Share</a></div><div class="related recommended more" data-main="0"><h4>More stories</h4><p><a>Another headline of ours</a></p></div>
    <div class="breadcrumb breadcrumbs pagination pager" data-main="0"><a>Home</a><a>Next</a></div></div></body></html>""",
    """<html><body><div class="topbar alert message" role="alert" data-main="0"><p>Please note: our office is closed on Monday.</p></div><div role="navigation" class="nav" data-main="0"><ul><li><a>A</a></li></ul></div>
    <div role="main" class="page"><article class="post"><figure><figcaption>What the picture shows.</figcaption></figure><p>Words of the article, with a <a>link</a> in the middle of the line.</p><aside class="sidebar" data-main="0"><p>Read our guide to everything.</p></aside><p>Last words.</p>
    <footer data-main="0"><p>Filed under news</p></footer></article></div><form class="search login" data-main="0"><label>Search</label><p>Find it here</p></form><div class="popup modal overlay" data-main="0"><p>Subscribe today for full access.</p></div></body></html>""",
    """<html><body><section><h1>Title</h1><h3>Subtitle of the text</h3><p>Content in a section, sentences and all.</p></section><section class="discussion responses" id="disqus" data-main="0"><p>Reader wrote: this was not what I expected at all.</p></section>
    <div class="disclaimer legal copyright" data-main="0"><p>All content is provided without warranty.</p></div><div class="advertisement ad" id="ad" data-main="0">Win a prize</div></body></html>""",
]

# Class names of elements that sites put around all they show.
WRAPPERS = ["", "site", "wrapper", "container", "page", "", "layout", "root app", "outer", "inner", "", "row", "grid", "columns", "content-area", "body"]
