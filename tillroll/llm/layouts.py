"""Labelled pages for training the main-text model.

The pages are made up: each combines one way of marking up an article with
some of the menus, notices and other furniture that surround articles. Elements
of the article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

HOLDERS = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div id="content">', "</div>"),
    ('<div class="post-body">', "</div>"), ('<section class="entry-content">', "</section>"), ('<div class="article-text">', "</div>"), ('<div class="story">', "</div>"), ('<div><div>', "</div></div>"), ("", ""),
]
FURNITURE = [
    "<nav><ul>{links}</ul></nav>", '<div class="menu"><ul>{links}</ul></div>', '<header><div class="logo">{short}</div><ul>{links}</ul></header>', '<header><p>{short}</p></header>',
    "<footer>{short}</footer>", "<footer><p>{text}</p><ul>{links}</ul></footer>", '<div class="footer"><p>{short}</p></div>', "<aside><h3>{short}</h3><p>{text}</p></aside>", '<aside><ul>{links}</ul></aside>',
    '<div class="sidebar"><h2>{short}</h2><ul>{links}</ul><p>{text}</p></div>', '<div id="sidebar"><div>{text}</div></div>', '<div class="ad">{text}</div>', '<div class="ad">{short}</div>', '<div class="advert"><p>{text}</p></div>', '<div class="banner sponsored">{short}</div>',
    '<div class="cookie-notice"><p>{text}</p><button>{short}</button></div>', '<div id="notice">{short}</div>', '<div class="alert">{text}</div>', '<form><p>{short}</p><input><button>{short}</button></form>', '<form class="search">{short}</form>',
    '<div class="newsletter"><form><p>{text}</p></form></div>', '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>', '<div class="share"><ul>{links}</ul></div>', '<div class="breadcrumb">{link} {link}</div>',
]
# Furniture that often stands inside the article's own element.
INNER = [
    '<section class="comments"><h3>{short}</h3><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p></div></section>', '<div id="comments"><ol><li><p>{text}</p></li><li>{text}</li></ol></div>', '<div class="ad">{text}</div>', '<aside><p>{text}</p></aside>',
    '<div class="share"><ul>{links}</ul></div>', '<div class="related"><ul>{links}</ul></div>', '<form><p>{short}</p></form>', '<footer><p>{short}</p></footer>', "<nav>{link} {link}</nav>", '<header><p>{short}</p></header>',
]
PARTS = ["<p data-main>{text}</p>"] * 6 + ["<h2 data-main>{short}</h2>", "<h3 data-main>{short}</h3>", "<p data-main>{short}</p>", "<ul data-main><li data-main>{text}</li><li data-main>{short}</li></ul>", "<ol data-main><li data-main>{short}</li></ol>",
    "<blockquote data-main><p data-main>{text}</p></blockquote>", "<table data-main><tr data-main><td data-main>{short}</td><td data-main>{short}</td></tr></table>", "<pre data-main>{text}</pre>", "<figure data-main><figcaption data-main>{short}</figcaption></figure>", "<div data-main>{text}</div>", "<section data-main><p data-main>{text}</p></section>"]


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """``count`` labelled pages, the same ones for a seed."""
    chance = random.Random(seed)

    def said(low: int, high: int) -> str:
        return " ".join("".join(chance.choices("aeinorst", k=chance.randint(2, 9))) for _ in range(chance.randint(low, high)))

    def fill(template: str) -> str:
        for name, make in (("{links}", lambda: "".join(f"<li><a>{said(1, 3)}</a></li>" for _ in range(chance.randint(3, 7)))), ("{link}", lambda: f"<a>{said(1, 2)}</a>"), ("{text}", lambda: said(8, 90).capitalize() + "."), ("{short}", lambda: said(1, 9))):
            while name in template:
                template = template.replace(name, make(), 1)
        return template

    pages = []
    for _ in range(count):
        start, end = chance.choice(HOLDERS)
        start = start.replace(">", " data-main>")
        parts = [chance.choice(["<h1 data-main>{short}</h1>", ""])] + chance.choices(PARTS, k=chance.randint(1, 12))
        if start:
            for inner in chance.sample(INNER, k=chance.choice([0, 0, 1, 2])):
                parts.insert(chance.choice([1, len(parts)]), inner)
        around = chance.sample(FURNITURE, k=chance.randint(1, 7))
        cut = chance.randint(0, len(around))
        title = "<head><title>{short}</title></head>"
        pages.append(fill("<html>" + title + "<body>" + "".join(around[:cut]) + start + "".join(parts) + end + "".join(around[cut:]) + "</body></html>"))
    return pages
