"""Tests for main text extraction. The pages defined here, including their comments and adverts, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterproof.frames import create_small_df
from meterproof.llm import queries
from meterproof.llm.main_text import extract_main_text, main_text
from tests.llm.corpora import generate_text, read_parquet_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

ONE, TWO, THREE, OTHER = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 10, 20)}." for seed in range(4)
)
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>{generate_text(n, 6)}, {generate_text(n, 3)}</a>"
        for n in range(3)
    )
    + "</ul>"
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LAYOUTS = {
    "semantic tags": f"<header>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}</article></main>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "bare divs": f"<div>{LINKS * 9}</div><div><div>{BODY}</div><div>Site, 2026</div></div>",
    "longer comments": f"<div class=post>{BODY}</div><div id=readerComments>{f'<article><p>{OTHER}</article>' * 20}",
    "split by an advert": f"<div><div><div><p>{ONE}<p>{TWO}</div></div><div class='ad-slot'>{OTHER}</div>"
    f"<div><div><p>{THREE}</div></div></div>",
    "loose sibling": f"<div><p>{ONE}<p>{TWO}</div><p>{THREE}</p><p><a href=x>{OTHER}</a></p><p>Imprint</p>",
    "uneven sections": f"<div><section><p>{ONE}</section><section><p>{TWO}<p>{THREE}</section></div>{LINKS}",
    "furniture inside": f"<article><p>{ONE}<script>a = '</p>'</script><form><p>{OTHER}</form><p>{TWO}</p>{LINKS}"
    f"<p hidden>{OTHER}</p><!-- {OTHER} --><p>{THREE}<span class=share>Share</span><button>Go</button></article>",
    "page-wide form": f"<form><div class='has-sidebar'><main>{BODY}</main><div class=sidebar>{OTHER}</div></div>",
    "describing classes": f"<form><div class=page-with-sidebar><article class='tag-social has-comments'>{BODY}",
    "layout table": f"<table><tr><td>{LINKS}<td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "lists and quotes": f"<div class=cookie-notice>{OTHER}</div><div><ul><li>{ONE}<li>{TWO}</ul><blockquote>{THREE}",
    "broken markup": f"</div><![endif]><![x]><article><p><b>{ONE}<br><p>{TWO}</i></p></p><p>{THREE}</article>Imprint",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == f"{ONE} {TWO} {THREE}"


LONG_TEXT = " ".join([f"{ONE} {TWO}"] * 6)
LONG_BODY = f"<p>{ONE}</p><p>{TWO}</p>" * 6
COOKIE_NOTICE = "We use cookies, as most sites do, to improve our service."
UNEVEN_PAGES = {
    "short last section": (
        f"<div><h1>Title</h1><section>{LONG_BODY}</section><section><h2>End</h2><p>So it went.</section></div>",
        f"Title {LONG_TEXT} End So it went.",
    ),
    "short part of the same class": (
        f"<div class=x1>{LONG_BODY}</div><div class=q7>{COOKIE_NOTICE}</div><div class=x1><p>So it went.</div>",
        f"{LONG_TEXT} So it went.",
    ),
    "parts that are cousins": (
        f"<div><h1>Title</h1><div class=k><h2>A</h2><div>{LONG_BODY}</div></div>"
        f"<div class=k><h2>B</h2><div><p>{THREE}</div></div></div><div><p>{OTHER}</div>",
        f"Title A {LONG_TEXT} B {THREE}",
    ),
    "short blocks between the parts": (
        f"<div><h1>Title</h1><p>In short</p><div>{LONG_BODY}</div><ul><li>salt<li>oil</ul><p>{THREE}<p>Yes.</div>",
        f"Title In short {LONG_TEXT} salt oil {THREE} Yes.",
    ),
    "unnamed notices beside a short article": (
        f"<div class=a1>{COOKIE_NOTICE}</div><div class=b2><h1>Title</h1><p>{ONE}</div><div class=c3><p>{COOKIE_NOTICE}</div>",
        f"Title {ONE}",
    ),
    "unnamed comments after a titled article": (
        f"<div class=b2><h1>Title</h1>{BODY}</div><h3>Views</h3>"
        f"<div class=c3>{f'<div><b>Reader</b><p>{OTHER}</p></div>' * 3}</div>",
        f"Title {ONE} {TWO} {THREE}",
    ),
    "second half under another class": (
        f"<div class=b2><h1>Title</h1><p>{ONE}<p>{TWO}</div><div class=c3><div><p>{THREE}</div></div>",
        f"Title {ONE} {TWO} {THREE}",
    ),
    "site title above a tiny article": (
        f"<div class=header><h1>The name of the site</h1></div><div><p>Hi.</div><div class=footer>{OTHER}</div>",
        "Hi.",
    ),
    "names written as one word": (
        f"<div class=commentary>{BODY}<ol class=commentlist><li>{OTHER}</ol><div id=sitefooter>{OTHER}</div></div>",
        f"{ONE} {TWO} {THREE}",
    ),
    "classes that give a state": (
        f"<div class='post comments-open ad-free'>{BODY}</div><div class=comments>{OTHER}</div>",
        f"{ONE} {TWO} {THREE}",
    ),
    "wrapper named after its sidebar, with longer comments": (
        f"<div class=content-sidebar-wrap><div><h1>Title</h1>{BODY}</div><div class=sidebar>{OTHER}</div></div>"
        f"<div class=comments>{f'<p>{OTHER}' * 20}</div>",
        f"Title {ONE} {TWO} {THREE}",
    ),
    "linked cells of a table": (
        f"<article>{BODY}<table><tr><td><a href=x>Rome</a><td>a city on seven hills</table></article>",
        f"{ONE} {TWO} {THREE} Rome a city on seven hills",
    ),
}


@pytest.mark.parametrize("layout", UNEVEN_PAGES)
def test_extracts_full_article_without_boilerplate_from_uneven_layouts(layout):
    content, expected = UNEVEN_PAGES[layout]
    assert (
        main_text(f"<html><body><div>{LINKS}</div>{content}</body></html>") == expected
    )


def test_handles_html_entities_whitespace_and_short_blocks():
    page = """<article><header><h1>Fish &amp;\n chips</h1><p>By someone</p></header>
        <p> caf&eacute;&#x21;\t<b>un</b>broken, <a href=x>linked</a> &lt;p&gt; &amp;lt;</p><p>No.</p></article>"""
    assert main_text(page) == "Fish & chips café! unbroken, linked <p> &lt; No."


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|a|b|h1|li|td|div|body|header|article|main|svg)( class=ad)?/?>",
            fullmatch=True,
        )
        | st.sampled_from(
            [
                "<",
                "<!",
                "<![",
                "<?",
                "&#",
                "&#x110000;",
                "&#" + "9" * 5000,
                "text, ",
                ">",
                "-->",
            ]
        )
    ).map("".join)
)
def test_arbitrary_markup_does_not_raise(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nested_html = "<div>" * 20_000 + "Deep."
    long_html = f"<p>{ONE}" * 5000
    html_pages = [
        None,
        "",
        "<nav>Only a menu</nav>",
        "plain",
        "plain",
        nested_html,
        long_html,
    ]
    pages_df = create_small_df(
        spark,
        [(None, None, page) for page in html_pages],
        "page_id long, url string, html string",
    )
    expected = ["", "", "", "plain", "plain", "Deep.", " ".join([ONE] * 5000)]
    assert collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages_df, "text")), "text"
    ) == sorted(zip(expected))
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_returns_article_text_for_each_page(spark, corpus_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted_rows(queries.page_texts(spark, corpus_dir)) == sorted(
        map(build_expected_row, read_parquet_rows(corpus_dir, "pages"))
    )
