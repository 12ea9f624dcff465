import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskcube.llm.html_text import BlockRules, extract_main_text
from riskcube.llm.queries import page_texts
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    table,
    add_conflicting_columns,
)

# All pages in this module, including their notices and reader comments, are synthetic.
SENTENCE = "The river rose in the night and it was over the bridge by the time that we came to it."
PROSE, MORE_PROSE, CHATTER = (
    f"{start}. {SENTENCE} {SENTENCE} {SENTENCE}" for start in ("First", "Then", "Well")
)
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a></ul>"
HTML_FRAGMENTS = [
    " ",
    *"< > / <! <![ -- ]]> <? & &# ; = ' p a li main script textarea svg x 1".split(),
]

main_text = BlockRules().main_text


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in read_parquet_rows(sample_data, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_data), expected)


def test_classifies_blocks_by_text_and_context_without_semantic_markup():
    page = f"""<div>Welcome</div>{MENU_HTML}<div>Today</div>
        <div><h2>High water</h2><p>{PROSE}<div>Look!</div><p>{MORE_PROSE}<div>{SENTENCE}</div></div>
        <div>Print</div><div>{"cheap boats " * 20}</div><div>{SENTENCE}</div>
        <div><a href=/c>{CHATTER}</a></div><div>All rights reserved</div>"""
    assert main_text(page).split("\n\n") == [
        "High water",
        PROSE,
        "Look!",
        MORE_PROSE,
        SENTENCE,
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</header>",
        "<footer>{}</footer>",
        "<aside><article>{}</article></aside>",
        "<form><label>{}</label><input><button>Send</button></form>",
        "<div class='cookieBanner'>{}</div>",
        "<div class='slot ad-top'><p>{}</div>",
        "<section id=comments><h3>Comments</h3><article><p>{}</article></section>",
        "<div role=complementary>{}</div>",
        "<div hidden>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var a = '</p><p>{}';</script>",
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_containing_prose(furniture, container):
    boilerplate = furniture.format(CHATTER)
    page = f"<body class=has-sidebar>{boilerplate}<{container}><p>{PROSE}</p>{boilerplate}<p>The end.</p></{container}>{boilerplate}"
    assert main_text(page) == f"{PROSE}\n\nThe end."


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<article><h1>Hi</h1><p>ok</article><p>Bye", "Hi\n\nok"),
        (
            f"<article><header><h1><a href=/>Title</a></h1>By someone</header><p>{PROSE}{MENU_HTML}",
            f"Title\n\n{PROSE}",
        ),
        (f"<article><p>{PROSE}</article><div><p>{CHATTER}</div>", PROSE),
        (f"<form><div class=with-sidebar><main><p>{PROSE}</main></div></form>", PROSE),
        (
            f"<main><p>{PROSE}<h2>See also</h2>{MENU_HTML}<p>Or these{MENU_HTML}<p>Fin</main>",
            f"{PROSE}\n\nFin",
        ),
        (
            "<article class=comments-open><pre>x <span class=comment># why</span></pre>",
            "x # why",
        ),
        (f"{MENU_HTML}<div>{SENTENCE}</div>", SENTENCE),
        ("<main>a<b>b</b>\n c<br>d<br> <br>e", "ab c d\n\ne"),
        ("<main>&amp;lt;&#233;&#x1F600;&nbsp;&bogus; 1 < 2", "&lt;é😀 &bogus; 1 < 2"),
        ("<main><table><tr><td>a<td>b</table>", "a\n\nb"),
        ("<main><ul><li>c<ul><li>d</ul></ul>e<hr>f</div></span>", "c\n\nd\n\ne\n\nf"),
    ],
)
def test_extracts_main_text_as_rendered(page, expected):
    assert main_text(page) == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "  " not in main_text("<main>" + "".join(fragments))


def test_handles_null_duplicate_nested_and_long_pages_with_conflicting_columns(spark):
    pages = [
        (None, None, ""),
        (1, "", ""),
        *[(2, "<main>😀", "😀")] * 2,
        (3, "<div>" * 20_000 + PROSE, PROSE),
        (4, f"<p>{PROSE}" * 5000, "\n\n".join([PROSE] * 5000)),
        (5, f"<main>&#{'9' * 5000};&#{'0' * 5000}65;&#{'0' * 5000};", "\ufffdA\ufffd"),
    ]
    result_df = extract_main_text(
        add_conflicting_columns(
            table(spark, "page_id long, html string", pages), "text", "n_chars"
        )
    )
    assert_rows_equal(
        result_df.select("page_id", "text", "n_chars"),
        [(i, text, len(text)) for i, _, text in pages],
    )
    assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(extract_main_text(table(spark, "html string", [])), [])
