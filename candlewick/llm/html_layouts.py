"""Synthetic labelled pages with placeholder text, used to train the default block classifier.

The same page sections are rendered in four markup styles: semantic tags, divs with a class or id, plain divs and
layout tables. Sections and their lengths are randomized so that the classifier has to generalize across layouts.
Training on labelled pages from your own crawl will give better results on that crawl.
"""

import random

LAYOUT_PAGES = 800

# The tag and attributes for each page section, as (semantic style, class/id style).
_MARKUP = {
    "header": ("header", 'div id="header"'),
    "menu": ("nav", 'div class="menu"'),
    "notice": ('div role="dialog"', 'div class="cookie-notice"'),
    "advert": ('div class="ad"', 'div class="sponsored"'),
    "main": ("main", 'div id="content"'),
    "article": ("article", 'div class="post"'),
    "share": ("footer", 'div class="share"'),
    "comments": ('section id="comments"', 'div class="comments"'),
    "sidebar": ("aside", 'div class="sidebar"'),
    "form": ("form", "form"),
    "footer": ("footer", 'div id="footer"'),
}


def _generate_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    style = seed % 4
    main_lines = []

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{rng.randrange(10**6)}" for _ in range(rng.randint(min_words, max_words))
        )

    def add_main_text(min_words: int, max_words: int) -> str:
        main_lines.append(make_text(min_words, max_words))
        return main_lines[-1]

    def make_links(min_words: int, max_words: int) -> str:
        items = [
            f'<a href="/">{make_text(min_words, max_words)}</a>'
            for _ in range(rng.randint(2, 5))
        ]
        return rng.choice(
            [
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<p>{' | '.join(items)}</p>",
                " ".join(items),
            ]
        )

    def make_section(name: str, inner_html: str, probability: float = 1.0) -> str:
        if rng.random() >= probability:
            return ""
        if style < 2 or name == "form":
            start_tag = _MARKUP[name][style % 2]
            return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
        return (
            f"<div>{inner_html}</div>"
            if style == 2 or name == "advert"
            else f"<table><tr><td>{inner_html}</table>"
        )

    def make_heading(text: str) -> str:
        level = rng.randint(2, 4)
        return f"<h{level}>{text}</h{level}>"

    def make_linked_paragraph() -> str:
        words = add_main_text(4, 50).split()
        split_idx = rng.randint(1, min(len(words) // 2, 8))
        return f'<p><a href="/">{" ".join(words[:split_idx])}</a> {" ".join(words[split_idx:])}</p>'

    paragraph_tag = "div" if rng.random() < 0.15 else "p"
    template_weights = {
        lambda: f"<{paragraph_tag}>{add_main_text(15, rng.choice([60, 150, 900]))}</{paragraph_tag}>": 8,
        lambda: f"<{paragraph_tag}>{add_main_text(1, 14)}</{paragraph_tag}>": 4,
        make_linked_paragraph: 2,
        lambda: f"{make_heading(add_main_text(1, 8))}<p>{add_main_text(5, 90)}</p>": 2,
        lambda: f"<section>{make_heading(add_main_text(1, 8))}<p>{add_main_text(2, 40)}</p></section>": 1,
        lambda: f"<ul><li>{add_main_text(1, 15)}<li>{add_main_text(1, 5)}</ul>": 1.5,
        lambda: f"<blockquote><p>{add_main_text(2, 40)}</p></blockquote>": 1,
        lambda: f"<table><tr><td>{add_main_text(1, 3)}<td>{add_main_text(1, 6)}</table>": 1,
        lambda: f'<div class="wide"><pre>{add_main_text(2, 30)}</pre></div>': 1,
        lambda: f'<div class="b{seed}">{make_text(3, 25)}</div>': 1,
        lambda: make_section("advert", make_text(3, 16)): 1,
        lambda: f'<p class="notice">{make_text(3, 40)}</p>' * (style < 2): 1.5,
        lambda: make_section("form", f"<p>{make_text(4, 20)}</p>"): 0.5,
        lambda: make_section("share", make_links(1, 6)): 1,
        lambda: make_section("share", make_links(1, 1)): 1,
        lambda: make_links(3, 8): 0.5,
        lambda: f'<div class="c{seed}">{make_links(1, 8)}</div>': 1,
    }
    headline = f"<h1>{add_main_text(1, 14)}</h1>" if rng.random() < 0.9 else ""
    headline += make_section("share", make_links(1, 2), 0.25)
    fragments = [
        f"<{paragraph_tag}>{add_main_text(2, 12) if style < 2 and rng.random() < 0.3 else add_main_text(40, 200)}</{paragraph_tag}>"
    ]
    fragments += [
        render()
        for render in rng.choices(
            list(template_weights), list(template_weights.values()), k=rng.randint(0, 9)
        )
    ]
    if rng.random() < 0.15:
        fragments = [f'<div class="row">{fragment}</div>' for fragment in fragments]
    body = (
        f"<div>{''.join(fragments)}</div>" if rng.random() < 0.3 else "".join(fragments)
    )
    comment_items = "".join(
        f'<div><a href="/">{make_text(1, 2)}</a><p>{make_text(3, 50)}</p></div>'
        for _ in range(3)
    )
    comments = make_section(
        "comments", make_heading(make_text(1, 2)) + comment_items, 0.4
    )
    comments_inside, comments_after = (
        (comments, "") if rng.random() < 0.3 else ("", comments)
    )
    main_column = (
        make_section("article", headline + body + comments_inside) + comments_after
    )
    sidebar = make_section(
        "sidebar",
        f"{make_heading(make_text(1, 3))}<p>{make_text(5, 40)}</p>{make_links(2, 8)}",
        0.6,
    )
    columns = rng.sample(
        [
            make_section("main", main_column) if rng.random() < 0.5 else main_column,
            sidebar,
        ],
        2,
    )
    sections = [
        make_section(
            "notice",
            f'<p>{make_text(8, 40)} <a href="/">{make_text(1, 2)}</a></p>',
            0.4,
        ),
        make_section(
            "header", f'<a href="/">{make_text(1, 3)}</a><p>{make_text(2, 10)}</p>', 0.6
        ),
        make_section("menu", make_links(1, 2), 0.9),
        make_section("advert", make_text(3, 25), 0.6),
        *columns,
        make_section("menu", make_links(1, 2), 0.3),
        make_section(
            "form",
            f"<p>{make_text(4, 20)}</p><input><button>{make_text(1, 2)}</button>",
            0.3,
        ),
        f"<div><p>{make_text(3, 35)}</p></div>" if rng.random() < 0.3 else "",
        make_section(
            "footer",
            make_text(3, 30) + (make_links(1, 2) if rng.random() < 0.5 else ""),
            0.9,
        ),
    ]
    return f"<html><body>{''.join(sections)}</body></html>", "\n".join(main_lines)


def generate_layout_pages(seeds: range = range(LAYOUT_PAGES)) -> list[tuple[str, str]]:
    """Generate one deterministic (HTML, main text) pair per seed."""
    return [_generate_page(seed) for seed in seeds]
