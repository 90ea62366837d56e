"""Tests for HTML text extraction. The pages, adverts and reader comments are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recolake.llm.html_extraction import extract_main_text, extract_main_text_batch
from tests.support import make_df, rows

FIRST_PARAGRAPH = "The river rose, slowly at first, and then all at once. By noon, the bridge was gone."
SECOND_PARAGRAPH = (
    "Nobody was hurt, the mayor said; the ferry, however, will not run until spring."
)
THIRD_PARAGRAPH = (
    "Engineers, who came on Monday, expect the repairs to take a year. Or two."
)
BODY_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>After</h2><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}<ul><li>One<li>Two</ul>"
EXPECTED_TEXT = (
    f"Flood {FIRST_PARAGRAPH} After {SECOND_PARAGRAPH} {THIRD_PARAGRAPH} One Two"
)
LINKS_HTML = (
    "<ul>" + '<li><a href="/x">Another story, with a long title.</a>' * 9 + "</ul>"
)
COMMENT_HTML = "<p>Well, I was there, and it was wet. Very wet, I would say.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{BODY_HTML}
        <footer>Share this.</footer><section id="comments">{COMMENT_HTML * 30}</section></article>
        <aside>{COMMENT_HTML * 9}</aside></main><form><label>Mail, please.</label></form>""",
    "named divisions": f"""<div class="cookieNotice">{COMMENT_HTML}</div><div id="menu">{LINKS_HTML}</div>
        <div class="layout has-sidebar"><div class="post-body">{BODY_HTML}<div class="ad-slot">Buy, now!
        </div></div><div class="sidebar">{COMMENT_HTML * 9}</div></div>
        <div class="site-footer">Us.</div>""",
    "meaningless names": f"""<div class="a">{LINKS_HTML}</div><div class="b"><div class="c">{BODY_HTML}</div>
        <div class="d">{f'<div class="e"><b>Ann</b>{COMMENT_HTML}</div>' * 20}</div></div>
        <div class="f">All rights reserved, 2020.</div>""",
    "numbered names": f"""<div class="c1">{COMMENT_HTML}</div><div class="c2">{BODY_HTML}</div>
        <div class="c3">{COMMENT_HTML}</div>""",
    "no names": f"<div>{LINKS_HTML}</div><div>{COMMENT_HTML}</div><div>{BODY_HTML}</div><div>Imprint.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td>{COMMENT_HTML}<tr><td>Imprint.</table>",
    "all in a form": f"<form><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div><footer>Imprint.</footer></form>",
    "bare": f"{LINKS_HTML}{BODY_HTML}",
    "misleading wrapper": f"""<div class="content-sidebar-wrap"><article>{BODY_HTML}</article>
        <aside>{COMMENT_HTML}</aside></div><div>All rights reserved, 2020.</div>""",
    "misleading class": f'<nav>{LINKS_HTML}</nav><article class="post comments-open">{BODY_HTML}</article>',
    "comments within": f'<article>{BODY_HTML}<div class="comment-list">{COMMENT_HTML * 4}</div></article>',
    "comments as articles": f"""<main><article>{BODY_HTML}</article><ol class="comment-list">
        {f'<li><article class="comment-body">{COMMENT_HTML * 9}</article>' * 5}</ol></main>""",
    "misleading name": f'<div class="a">{LINKS_HTML}</div><div class="sidebar">{BODY_HTML}</div>',
    "article in a form": f"<form>{LINKS_HTML}<article>{BODY_HTML}</article></form><footer>{FIRST_PARAGRAPH}</footer>",
    "advert amid plain text": f"""<div class="c"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>After</h2>
        <div class="ad-slot">Buy, now!</div><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}<ul><li>One<li>Two</ul></div>
        <div class="comments-area">{COMMENT_HTML * 30}</div>""",
}


def extract_text(html: str) -> str:
    return extract_main_text_batch(pa.array([html]))[0].as_py()


def test_extracts_article_from_all_layouts(spark):
    head = '<!DOCTYPE html><html><head><title>Flood</title><script>a="</p>"</script></head><body>'
    pages_df = make_df(
        spark,
        "url string, html string",
        [(name, head + body) for name, body in LAYOUTS.items()],
    )
    assert dict(rows(extract_main_text(pages_df), "url", "text")) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\tb<br>c<b>d</b>e &amp;amp; &#233;&lt;i&gt;<!-- no --></p>",
            "a b cde &amp; é<i>",
        ),
        (
            '<p>Seen <span hidden>not</span><i style="display: none">not</i>here</p>',
            "Seen here",
        ),
        ("<p>1 < 2</div></b> and <b>open<p>still", "1 < 2 and open still"),
        (f'<div class="ad">{FIRST_PARAGRAPH}</div><article><p>Hi</article>', "Hi"),
        (
            f"<article><header><h1><a href=x>Top</a></h1></header><p>{FIRST_PARAGRAPH}</article>",
            f"Top {FIRST_PARAGRAPH}",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}<table><tr><th>a<td>1</table><p>See <a href=x>this</a>",
            f"{FIRST_PARAGRAPH} a 1 See this",
        ),
        (
            f'<main><p>{FIRST_PARAGRAPH}<div class="code"><pre>x = 1</pre></div><p>{THIRD_PARAGRAPH}',
            f"{FIRST_PARAGRAPH} x = 1 {THIRD_PARAGRAPH}",
        ),
        (
            f"<article><div><p>{FIRST_PARAGRAPH}</div><div><p>Yes</div><div><p>{THIRD_PARAGRAPH}</div>",
            f"{FIRST_PARAGRAPH} Yes {THIRD_PARAGRAPH}",
        ),
        (
            f'<article><h1>Top</h1><div class="text"><p>{FIRST_PARAGRAPH}</p></div></article>',
            f"Top {FIRST_PARAGRAPH}",
        ),
        (
            f"<nav>{LINKS_HTML}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<style>p {}</style><script>never closed", ""),
        ("<![odd[ x ]]><p title='a>b'>&#xD800;<svg/> &#" + "1" * 9000, "\ufffd \ufffd"),
        ('<p>cut off<a x="' * 2 + "<a " * 50_000, "cut off"),
        (
            f'<article><p>{FIRST_PARAGRAPH}<section id="discussion"><h2>Discussion</h2><p>So.</section>',
            f"{FIRST_PARAGRAPH} Discussion So.",
        ),
        (
            f'<article><p>{THIRD_PARAGRAPH}<section id="related-work"><h2 id="search">On</h2><p>{FIRST_PARAGRAPH}',
            f"{THIRD_PARAGRAPH} On {FIRST_PARAGRAPH}",
        ),
        ('<p>The <span class="search-hit">river</span> rose.</p>', "The river rose."),
        (
            f'<article><p>{FIRST_PARAGRAPH}</p><h2><a href="#x">Aftermath</a></h2><p>{THIRD_PARAGRAPH}</p></article>',
            f"{FIRST_PARAGRAPH} Aftermath {THIRD_PARAGRAPH}",
        ),
    ],
    ids=range(18),
)
def test_extracts_text_from_html_fragments(html, text):
    assert extract_text(html) == text


def test_zero_threshold_keeps_blocks_with_boilerplate_names():
    page = pa.array([LAYOUTS["semantic"]])
    full_text = " ".join(
        re.sub("<label>.*</label>|<[^>]*>", " ", LAYOUTS["semantic"]).split()
    )
    assert extract_main_text_batch(page, threshold=0).to_pylist() == [full_text]


def test_extracts_article_without_semantic_tags_or_class_names(sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    expected = extract_main_text_batch(pa.array(pages)).to_pylist()
    obfuscated_pages = [
        re.sub(r'class="(\w+)"', r'class="zq\1x"', page) for page in pages
    ]
    assert extract_main_text_batch(pa.array(obfuscated_pages)).to_pylist() == expected

    def replace_with_div(tag: re.Match) -> str:
        return "</div>" if tag[1] else f'<div class="c{len(tag[2])}">'

    div_pages = pa.array(
        [
            re.sub("<(/?)(article|nav|footer)>", replace_with_div, page)
            for page in obfuscated_pages
        ]
    )
    assert sum(
        map(str.__eq__, extract_main_text_batch(div_pages).to_pylist(), expected)
    ) >= 0.95 * len(pages)
