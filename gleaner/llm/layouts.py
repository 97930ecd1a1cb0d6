"""Labelled pages from which the default page model learns.

The pages are made up: every layout is a combination of the regions that sites put around an
article, under the tag and class names that they commonly use. ``data-main`` marks what belongs
to the article (``yes``) and what inside it does not (``no``).
"""

from __future__ import annotations

import random

MENU = ['<nav>{}</nav>', '<div class="menu">{}</div>', '<div class="nav">{}</div>', '<div id="menu">{}</div>', '<ul class="navigation">{}</ul>',
        '<div class="navbar top-menu">{}</div>', '<nav class="breadcrumb">{}</nav>', '<div role="navigation">{}</div>']
HEADER = ['<header>{}</header>', '<div id="header">{}</div>', '<div class="site-header">{}</div>', '<header class="masthead">{}</header>',
          '<div class="top-bar">{}</div>', '<div role="banner">{}</div>']
FOOTER = ['<footer>{}</footer>', '<div id="footer">{}</div>', '<div class="site-footer">{}</div>', '<div class="copyright">{}</div>',
          '<div role="contentinfo">{}</div>']
SIDE = ['<aside>{}</aside>', '<div class="sidebar">{}</div>', '<div id="sidebar-right">{}</div>', '<div class="widget">{}</div>',
        '<aside class="related">{}</aside>', '<div class="related-posts">{}</div>', '<div class="recommended">{}</div>']
NOTICE = ['<div class="cookie-notice">{}</div>', '<div class="notice">{}</div>', '<div id="cookie-banner">{}</div>',
          '<div class="alert">{}</div>', '<div class="gdpr consent">{}</div>', '<div role="alert">{}</div>', '<div class="popup modal">{}</div>']
ADVERT = ['<div class="ad">{}</div>', '<div class="ads">{}</div>', '<div class="advert">{}</div>', '<div class="advertisement">{}</div>',
          '<div id="ad-top">{}</div>', '<div class="sponsored">{}</div>', '<div class="promo">{}</div>', '<section class="banner">{}</section>']
FORM = ['<form>{}</form>', '<form class="newsletter">{}</form>', '<div class="subscribe">{}</div>', '<form id="search">{}</form>',
        '<div class="login">{}</div>', '<div class="signup">{}</div>']
SHARE = ['<div class="share">{}</div>', '<div class="social">{}</div>', '<ul class="share-buttons">{}</ul>', '<div class="tags">{}</div>']
COMMENTS = ['<section class="comments">{}</section>', '<div id="comments">{}</div>', '<div class="comment-list">{}</div>',
            '<ol class="comments">{}</ol>', '<section id="reader-comments">{}</section>', '<div class="discussion">{}</div>',
            '<div class="comment">{}</div>', '<div class="replies">{}</div>', '<div class="feedback">{}</div>', '<div class="responses">{}</div>',
            '<section class="reviews">{}</section>']
ARTICLE = ['<article>{}</article>', '<article class="post">{}</article>', '<main>{}</main>', '<div class="content">{}</div>',
           '<div id="content">{}</div>', '<div class="article-body">{}</div>', '<div class="entry-content">{}</div>', '<div class="story">{}</div>',
           '<main><article>{}</article></main>', '<div class="post-content">{}</div>', '<div class="main-text">{}</div>',
           '<section class="article">{}</section>', '<div class="post">{}</div>', '<div class="blog-post">{}</div>', '<div role="main">{}</div>', '<div>{}</div>', '<div id="main"><div class="text">{}</div></div>']
AROUND = ['{}', '<div id="wrapper">{}</div>', '<div class="container">{}</div>', '<div class="page"><div class="row">{}</div></div>']


def _mark(html: str, label: str) -> str:
    at = html.index(">")
    return f'{html[:at]} data-main="{label}"{html[at:]}'


def labelled_pages(count: int = 500, seed: int = 7, bare: float = 0.15) -> list[str]:
    """``count`` labelled pages, the same for the same ``seed``; a share ``bare`` has articles without an element of their own."""
    rng = random.Random(seed)
    words = lambda a, b: " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(a, b)))
    text = lambda a=8, b=80: words(a, b) + rng.choice([".", ".", ".", "", "!", "?"])
    links = lambda: "".join(f"<li><a>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 7)))
    notes = lambda: "".join(f"<p>{text(4, 50)}</p>" for _ in range(rng.randint(1, 4)))
    small = lambda: rng.choice([text(1, 14), text(8, 60), words(1, 3), f"<p>{text(8, 60)}</p>", f"<p>{text(2, 20)}</p>", f"<a>{words(1, 4)}</a>", f"<h3>{words(1, 3)}</h3><ul>{links()}</ul>"])
    place = lambda region, inner: rng.choice(region).format(inner)
    inner_block = lambda: rng.choice([
        f"<p>{text()}</p>", f"<p>{text()}</p>", f"<p>{text(1, 8)}</p>", f"<p>{text(3, 20)} <a>{words(1, 4)}</a> {text(3, 20)}</p>", f"<h2>{words(1, 8)}</h2>",
        f"<ul><li>{text(2, 12)}</li><li>{text(2, 12)}</li></ul>", f"<blockquote><p>{text(5, 40)}</p></blockquote>", f"<pre>{text(3, 30)}</pre>",
        f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>", f"<figure><figcaption>{text(3, 14)}</figcaption></figure>",
        f"<div>{text(5, 60)}</div>", f"<section><h2>{words(1, 6)}</h2><p>{text()}</p></section>"])
    pages = []
    for _ in range(count):
        title = f"<h1>{words(2, 12)}</h1>"
        blocks = [rng.choice([title, title, f"<header>{title}</header>", ""])] + [inner_block() for _ in range(rng.randint(1, 12))]
        for region in (ADVERT, SIDE, SHARE, FORM, NOTICE):
            if rng.random() < 0.15:
                blocks.insert(rng.randint(1, len(blocks)), _mark(place(region, small()), "no"))
        if rng.random() < 0.25:
            blocks.append(_mark(place(COMMENTS, notes()), "no"))
        if rng.random() < bare:
            body = "".join(b if " data-main=" in b[: b.index(">")] else _mark(b, "yes") for b in blocks if b)
        else:
            body = _mark(place(ARTICLE, "".join(blocks)), "yes")
        before = [place(r, small() if r is not MENU or rng.random() < 0.4 else f"<ul>{links()}</ul>") for r in (HEADER, MENU, ADVERT, NOTICE, FORM, SIDE) if rng.random() < 0.5]
        after = [place(r, small()) for r in (SIDE, SHARE, ADVERT, FORM, NOTICE) if rng.random() < 0.3]
        after += [place(COMMENTS, notes())] * (rng.random() < 0.4) + [place(FOOTER, small())] * (rng.random() < 0.8)
        rng.shuffle(before)
        pages.append(f"<html><body>{rng.choice(AROUND).format(''.join([*before, body, *after]))}</body></html>")
    return pages
