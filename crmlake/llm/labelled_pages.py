"""Small made-up pages that show which text blocks belong to an article.

Each text block starts with ``+`` if it belongs to the article and with ``-`` if not.
"""

NAV = '<nav><ul><li><a href="/">-Home</a></li><li><a href="/news">-News</a></li><li><a href="/about">-About us</a></li></ul></nav>'
LONG = ("+The river rose again last night and the lower road was closed until noon, so most of the market moved up to the "
        "square, where the stalls stood closer together than anybody could remember and trade went on as usual.")
MIDDLE = "+Nobody was hurt, and by the evening the water had gone back to its bed."

PAGES = [
    # An article with short and long paragraphs between menu, advert and footer.
    f'<body>{NAV}<div class="ad">-Buy two and get a third one for free today.</div><article><h1>+High water</h1><p>{LONG}</p>'
    f'<p>+So it goes.</p><p>{MIDDLE}</p><p>+Yes.</p></article><footer>-© Example Press. All rights reserved by the publisher.</footer></body>',
    # The same with a notice, a sidebar, a form and comments, also within the article.
    f'<body><div class="cookie notice"><p>-We use cookies to make this page work better for all of our readers.</p></div>{NAV}'
    f'<main><article><h1>+A market on the square</h1><p>{MIDDLE}</p><p>{LONG}</p><form><p>-Sign up for our weekly letter</p></form>'
    f'<p>+See the <a href="/map">+map of the stalls</a> for more.</p><section class="comments"><h2>-Two comments</h2>'
    f'<p>-I was there and it was much worse than you write, the water stood in our kitchen all night long and no one came.</p>'
    f'<p>-Same here.</p></section></article></main><aside><h3>-Read next</h3><p>-Ten places to see before the summer ends</p></aside></body>',
    # Plain text outside of a marked article doesn't belong to it.
    f'<body><div>-Order the valley calendar now and save.</div><div><p>-This page was moved to a new address last week, so please '
    f'change your bookmarks.</p></div><article><h1>+High water</h1><p>{LONG}</p><p>+More soon.</p></article><div><p>-Printed on paper from '
    f'the valley, with ink from the valley, by people who live here.</p></div></body>',
    # Only links in an article: a list of sources still belongs to it.
    f'<body><header><p>-Example Press</p><p>-News for the valley since 1901, every day but Sunday</p></header><article><h1>+Sources</h1>'
    f'<ul><li><a href="/a">+Report of the water board</a></li><li><a href="/b">+Photographs</a></li></ul><p>{LONG}</p></article>'
    f'<footer><p>-Imprint</p></footer></body>',
    # Pages that mark no article: long text with few links counts, and what stands next to it.
    f'<body><div><a href="/">-Home</a> <a href="/news">-News</a> <a href="/shop">-Shop</a></div><h1>+High water in the valley</h1>'
    f'<p>{LONG}</p><p>{MIDDLE}</p><p>{LONG}</p><div><a href="/terms">-Terms</a> <a href="/privacy">-Privacy</a></div></body>',
    f'<body><div><a href="/">-Start</a></div><div><a href="/all">-All articles</a></div><h2>+A new bridge</h2><div>{LONG}</div><div>{MIDDLE}</div>'
    f'<div>{LONG}</div><div id="sidebar"><p>-Weather: rain, and more rain at the end of the week in most of the valley</p></div>'
    f'<div><a href="/next">-Next page</a></div></body>',
    f'<body><div class="menu"><p>-Sections</p></div><p>{MIDDLE}</p><p>+It was quiet.</p><p>{LONG}</p><div class="footer"><p>-Write to us</p></div></body>',
    # Names of the page, the article and what contains it may tell of other parts.
    f'<body class="no-sidebar"><div class="content-sidebar">{NAV}<article class="post comments-open"><h1>+High water</h1><p>{LONG}</p><p>+So it goes.</p>'
    f'</article><div class="comments"><article class="comment"><p>-The water stood in our street as well, and nobody came to help.</p></article></div></div></body>',
    f'<body class="has-share-buttons"><div class="reader"><main class="search-reader"><h1>+A new bridge</h1><p>{MIDDLE}</p><p>{LONG}</p></main></div>'
    f'<div class="sidebar"><p>-Rain at the end of the week</p></div></body>',
]
