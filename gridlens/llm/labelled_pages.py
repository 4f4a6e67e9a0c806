"""Small labelled pages that the main-text model learns from.

They were made up for training: common layouts, with ``data-main`` marking what
belongs to the article (1) and what does not (0).
"""

_LONG = ("The council met on Monday to discuss the new bridge. Work should begin in spring, and traffic will be led around the "
         "old town until it is done. Residents asked for more crossings.")
_SHORT = "It passed."
_PLAIN = "bridge bridge stone stone stone sand and steel " * 9
_MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Contact</a></li></ul>"
_REMARK = "<li class='comment'><p>I read this twice. Great work by everyone, thanks for the report!</p></li>"
_BODY = f"<h1>A bridge for the town</h1><p>{_LONG}</p><p>{_SHORT}</p><h2>Costs</h2><p>{_LONG}</p><ul><li>Steel</li><li>Stone and sand.</li></ul>"
_FOOT = "&copy; 2024 The Paper. All rights reserved."

LABELLED_PAGES = [
    f"<body><nav>{_MENU}</nav><div class='ad'>Buy two shoes. Pay for one.</div><article data-main=1>{_BODY}</article><footer>{_FOOT}</footer></body>",
    f"<body><header><p>The Paper</p>{_MENU}</header><main data-main=1>{_BODY}<section class='comments' data-main=0><h2>Comments</h2><ul>{_REMARK * 3}</ul>"
    f"<form><label>Your name</label><button>Send</button></form></section></main><footer><p>{_FOOT}</p></footer></body>",
    f"<body><div id='header'>{_MENU}</div><div class='wrap'><div class='post-content' data-main=1>{_BODY}</div>"
    f"<div class='sidebar'><h3>Most read</h3>{_MENU}<p>{_LONG}</p></div></div><div id='footer'>{_FOOT}</div></body>",
    f"<body><div class='cookie-notice'><p>We use cookies to make this site better. By going on you agree to that.</p><button>Accept</button></div>"
    f"<article data-main=1>{_BODY}<aside data-main=0><p>{_LONG}</p></aside><div class='share' data-main=0><p>Share this</p></div><p>{_SHORT}</p>"
    f"<form data-main=0><p>Sign up for our letter. It is free.</p><button>Go</button></form></article><div id='comments'>{_REMARK * 2}</div></body>",
    f"<body><div>{_MENU}</div><div data-main=1>{_BODY}<blockquote><p>{_LONG}</p></blockquote></div><div><a href='/x'>Imprint</a></div></body>",
    f"<body><article data-main=1><h1>A bridge</h1><p>{_SHORT}</p><p>Yes</p></article><div class='related'><h3>More</h3><p>{_LONG}</p></div></body>",
    f"<body><div class='menu'>{_MENU}</div><div id='main' data-main=1><section><h1>A bridge</h1><div>{_LONG}</div><div>{_SHORT}</div></section></div>"
    f"<div class='newsletter-signup'><p>{_LONG}</p></div></body>",
    f"<body><nav>{_MENU}</nav><p data-main=1>{_LONG}</p><p data-main=1>{_LONG}</p><footer>{_FOOT}</footer></body>",
    f"<body><nav>{_MENU}</nav><div class='ad'>{_LONG}</div><article data-main=1><h1>{_PLAIN}</h1><p>{_PLAIN}</p></article><footer>{_LONG}</footer></body>",
    f"<body><article data-main=1><p>{_PLAIN}</p></article><div class='promo'>{_PLAIN}</div><footer><p>{_PLAIN}</p></footer></body>",
    f"<body><article data-main=1>{_PLAIN}</article><article data-main=1><p>Stone</p></article><aside>{_LONG}<p>{_LONG}</p></aside></body>",
    f"<body><header>{_MENU}</header><section class='login'><form><label>Name</label><button>Enter</button></form></section><footer>{_FOOT}</footer></body>",
]
