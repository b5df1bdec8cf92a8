"""Tests for main text extraction, using synthetic page layouts that contain a known article."""

import pytest

from footfall.llm.main_text import (
    Label,
    extract_main_text,
    propagate_labels,
    extract_main_blocks,
)
from tests.llm.support import make_unique_words, table, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "page_id long, url string, html string"


def make_paragraph(seed, num_words=40):
    return (
        " ".join(
            f"the {word}" if n % 2 else word
            for n, word in enumerate(make_unique_words(seed, num_words))
        )
        + "."
    )


TITLE = "A title"
FIRST = make_paragraph(1)
SHORT = "Quite so."
SECOND = make_paragraph(2)
LAST = "The end."
ARTICLE = [TITLE, FIRST, SHORT, SECOND, LAST]
PARAGRAPHS = f"<p>{FIRST}<p>{SHORT}</p><p>{SECOND}</p><p>{LAST}</p>"
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"
OTHER_PARAGRAPH = make_paragraph(3)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}<footer>Filed</footer></article>
        <section id=comments><article><p>{OTHER_PARAGRAPH * 9}</p></article></section></main><aside><p>{OTHER_PARAGRAPH}</aside>""",
    "named": f"""<body class="has-sidebar"><div class=cookieBar><p>{OTHER_PARAGRAPH}</div><div class="post has-comments">
        <div class=entry-header><h1>{TITLE}</h1>by someone</div><div class=entry-content>{PARAGRAPHS}</div></div>
        <div class=comment><p>{OTHER_PARAGRAPH}</div>""",
    "unnamed": f"""<div class=a1><div class=b2>{MENU}</div><div class=c3>{BODY}</div><div class=d4><h3>Talk</h3>
        <div class=e5><b>reader</b><p>{OTHER_PARAGRAPH}</div>
        <div class=e5><b>reader</b><p>{OTHER_PARAGRAPH * 3}</div></div>© Site</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{OTHER_PARAGRAPH}<tr><td>© Site</table>",
    "divs": f"<div>{MENU}</div><div class=x><h1>{TITLE}</h1><div>{'</div><div>'.join(ARTICLE[1:])}</div></div>",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class=ad>{OTHER_PARAGRAPH}</div><p>{SHORT}</p>{MENU}
        <p hidden>{OTHER_PARAGRAPH}</p><p>{SECOND}<form><p>{OTHER_PARAGRAPH}</p><button>Go</button></form><p>{LAST}</article>""",
    "split": f"""{MENU}<div><div class=s><h1>{TITLE}</h1><p>{FIRST}<p>{SHORT}</div>{MENU}
        <div class=s><p>{SECOND}<p>{LAST}</div></div><div>© Site</div>""",
    "title apart": f"{MENU}<div><h1>{TITLE}</h1></div><div class=content>{PARAGRAPHS}</div><div>© Site</div>",
    "flat": f"<body>{MENU}{BODY}{MENU}<div>© Site</div>",
    "in a form": f"<form id=page>{MENU}<div>{BODY}</div></form>",
    "talk inside": f"<div>{BODY}<h3>Talk</h3><div><div><p>{OTHER_PARAGRAPH}</div><div><p>{OTHER_PARAGRAPH}</div></div></div>",
    "flat notices": f"<div>{OTHER_PARAGRAPH[:200]}</div>{BODY}<div>{OTHER_PARAGRAPH}</div>",
    "named parts": f"""<h1 class=post-title>{TITLE}</h1><div class=story-part><p class=article-text>{FIRST}<p>{SHORT}
        </div><div class=promo>{OTHER_PARAGRAPH}</div><div class=story-part><p>{SECOND}<p>{LAST}</div><div>{OTHER_PARAGRAPH}</div>""",
    "minor heading": f"""<title>{TITLE} | Site</title><div><p>{OTHER_PARAGRAPH * 4}</div>{MENU}
        <div><h2>{TITLE}</h2>{PARAGRAPHS}</div>""",
    "teasers": f"<article><h2>Other</h2><p>{OTHER_PARAGRAPH * 4}</article><article>{BODY}</article>",
    "talk in main": f"<main><div class=c3>{BODY}</div>{MENU}<div class=d4><div class=e5><p>{OTHER_PARAGRAPH}</div></div></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE


def test_stop_words_distinguish_prose_from_keyword_lists():
    keywords = " ".join(make_unique_words(4, 60))
    assert extract_main_blocks(
        f"<div>{keywords}</div><p>{FIRST}</p><div>{keywords}</div>"
    ) == [FIRST]


def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours():
    labels = {"G": Label.GOOD, "B": Label.BAD, "l": Label.LIKELY, "s": Label.SHORT}
    keep_mask = propagate_labels(
        [labels[code] for code in "slGssGslBslB"], [False] * 12
    )
    assert "".join("x" if keep else "." for keep in keep_mask) == ".xxxxx.x...."


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<article><p>a&amp;b &#233;&eacute;\n <b>bo</b>ld<br>next<p>1 < 2",
            ["a&b éé bold next", "1 < 2"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- no --><p>only</p>",
            ["only"],
        ),
        (
            "<![odd[ x ]]></div></b><p><b>one<p>two</b> too<svg><text>no</text></svg>",
            ["one", "two too"],
        ),
        (
            "<article><h1>NO!! STOP!!</h1><p>" + "WORDS!! " * 30,
            ["NO!! STOP!!", ("WORDS!! " * 30).strip()],
        ),
        ("<nav><a href=/>open link</nav><article><p>text", ["text"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
        (MENU, []),
    ],
    ids=range(7),
)
def test_handles_markup_edge_cases(html, expected):
    assert extract_main_blocks(html) == expected


def test_extracts_untruncated_text_for_every_row(spark):
    long_html = f"<article>{f'<p>{FIRST}' * 5000}"
    rows = [
        (1, "u", "<p>😀"),
        (1, "u", "<p>😀"),
        (None, None, None),
        (2, "v", ""),
        (3, "w", long_html),
    ]
    expected_texts = ["😀", "😀", "", "", " ".join([FIRST] * 5000)]
    extracted = extract_main_text(with_conflicting_columns(table(spark, SCHEMA, rows)))
    assert_rows_equal(
        extracted,
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert_rows_equal(extract_main_text(table(spark, SCHEMA, [])), [])
