import html
import re

import pytest

from reeltide.llm.html_extraction import main_text
from reeltide.llm.queries import html_extraction, read
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpus import generate_text

# The pages are synthetic, including their notices, ads and user comments.
FIRST = generate_text(70, 1)
SECOND = generate_text(50, 2)
OTHER = generate_text(25, 3)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND}"
LINKS = "".join(f'<li><a href="/{k}">Page {k}</a>' for k in range(8))
COMMENTS = "".join(
    f"<article><p>{generate_text(150, k)}</p></article>" for k in range(4)
)
REPLY = f"<div><b>Reader</b><p>{OTHER}</p></div>"
COMMENT_WITH_BYLINE = f"<div><div><a href=/u>Reader</a> on 3 May</div><p>{generate_text(200, 4)}</p></div>"
COMMENT_WITH_REPLY_LINK = f"<li><b>Reader</b><p>{OTHER}</p><a href=#reply>Reply</a>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header>"
    f"<h1>Title</h1></header>{BODY}<footer>Tags</footer></article></main><aside>{OTHER}</aside>",
    "unnamed boxes": f"<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div><div><h1>Title</h1>{BODY}"
    f"</div><div><h3>More</h3><ul>{LINKS}</ul></div></div><div><p>{OTHER}</p></div>",
    "unnamed boxes side by side": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div>"
    f"<div><p>{OTHER}</p></div>",
    "headline outside": f"<ul>{LINKS}</ul><h1>Title</h1><div class=text>{BODY}</div><p>{OTHER}",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>{OTHER}</table>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><b>Title</b><br>{FIRST}<br><br>Short.<br>"
    f"{SECOND}</div><div>Small print.</div>",
    "long comments": f"<div><h1>Title</h1>{BODY}</div><div id=userComments>{COMMENTS}</div>",
    "unnamed comments": f"<article><h1>Title</h1>{BODY}</article><section>{COMMENTS}</section>",
    "nothing named": f"<div><div><h1><a href=/>Site</a></h1></div><div><h1>Title</h1>{BODY}</div>"
    f"<div>{REPLY * 12}</div></div>",
    "linked site name": f"<div><h1><a href=/>Site</a></h1><div><h2>Title</h2>{BODY}</div>{OTHER}",
    "named wrapper": f'<form><div class="has-sidebar"><div><h1>Title</h1>{BODY}</div>'
    f'<div class="sidebar"><p>{OTHER}</div></div></form>',
    "named article": f"<div id=header><h1>Site</h1></div><div class=comments-open><h1>Title</h1>"
    f"{BODY}</div><div class=comments>{COMMENTS}</div>",
    "interrupted": f"<div class=part><h1>Title</h1><p>{FIRST}</div><div class=ad-slot>{OTHER}</div>"
    f"<div class=part><p>Short.<p>{SECOND}</div><div role=dialog><p>{OTHER}</div>",
    "inserts": f"<article><h1>Title</h1><ul>{LINKS}</ul><section>{BODY}</section><p hidden>{OTHER}"
    f"</p><form><label>Name</label><button>Send</button></form><script>'</p>'</script></article>",
    "unnamed banner": f"<div><h1>Title</h1><div><a href=/buy><img>{OTHER}</a></div>{BODY}</div>",
    "thread inside": f"<div><h1>Title</h1>{BODY}<ol>{COMMENT_WITH_REPLY_LINK * 3}</ol></div>",
    "thread longer than the article": f"<div><h2>Title</h2>{BODY}</div>"
    f"<div><h3>9 answers</h3>{COMMENT_WITH_BYLINE * 9}</div>",
    "lesser heading above two parts": f"<ul>{LINKS}</ul><div><h2>Title</h2><div><p>{FIRST}</div>"
    f"<div><p>Short.<p>{SECOND}</div></div><div><p>{OTHER}</div>",
    "bare": f"<title>Site</title><style>p {{}}</style><h1>Title</h2>{BODY}<!-- {OTHER} -->",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_short_article_when_headline_is_in_separate_container():
    title = generate_text(12, 5)
    page = f"<div><div><h1>{title}</h1></div><div><p>{OTHER}</div></div><div><p>{SECOND}</div>"
    assert main_text(page) == f"{title} {OTHER}"


@pytest.mark.parametrize(
    "body",
    [
        f"<div>{COMMENT_WITH_BYLINE * 3}</div>",
        f"{BODY}<div>{f'<div><b>A question?</b><p>{OTHER}</div>' * 3}</div>",
        f"{BODY}<ul>{f'<li><a href=/film>A film</a><p>{OTHER}' * 3}</ul>",
        f"{BODY}<div><h2><a href=#end>The end</a></h2></div><table><td><a href=/x>Cell</a></table>",
    ],
    ids=["forum", "questions", "linked items", "linked heading and cell"],
)
def test_keeps_content_that_resembles_comments_or_ads(body):
    page = f"<div><h1>Title</h1>{body}</div>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><footer>Small print.</footer>", ""),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x7535;&nbsp;\n c", "a&b <i> é电 c"),
        (
            "<p>un<b>bro</b>ken<br>line</p><p><a href=x>A link</a></p>",
            "unbroken line A link",
        ),
        ("<p>x < y</i></div> <![odd]> z<p>cut <a href=", "x < y z cut"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("never closed" + "<a " * 50_000, "never closed"),
        ("never closed" + "<!--x>" * 50_000, "never closed"),
        ("<main>" + "<div class=header>" * 30_000 + "deep", "deep"),
        ("<b>" * 20_000 + "<h1>x</h1>" * 20_000, " ".join("x" * 20_000)),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_extracts_article_text_from_every_page(spark, medium_dir):
    expected = []
    for page_id, url, page in sorted(collect_rows(read(spark, medium_dir, "pages"))):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(html_extraction(spark, medium_dir)) == expected
