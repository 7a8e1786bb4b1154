"""Tests for main-text extraction. All sites, articles and reader comments are synthetic."""

from random import Random

import pytest

from bandwatch.llm.page_pruning import Page
from bandwatch.llm.style_trees import extract_main_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"

# This layout has no semantic tag or class names to distinguish the article from boilerplate.
OPAQUE_LAYOUT = """<html><body><div class="q1"><div class="q2">The Example Herald, with all the news
    that is fit to invent, brought to you every day by a staff that does not exist</div>
    <div class="q3"><a href="/">Home</a> <a href="/x">{link}</a></div></div>
    <div class="q4" id="p{number}"><h1>{title}</h1><div class="q5"><p>{first}</p>
    <div class="q6">{notice}</div><p>{second}</p><p>Reporting by staff.</p></div></div>
    <div class="q7">{comments}</div><div class="q8">Printed on recycled bits.</div></body></html>"""


def text_of(html: str) -> str:
    return Page(html, site=0).main_text({}, least_importance=0.4)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text, 1 < 2 &amp; 3 > 2", "just text, 1 < 2 & 3 > 2"),
        (
            "<P>a&nbsp;\n b<b>c</b><br>d<p>&#x1F321;&eacute;&lt;p&gt;&amp;lt;",
            "a bc d\n🌡é<p>&lt;",
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><style>p{}</style><!-- <p>c -->x",
            "x",
        ),
        (
            "<p title='a>b' class=\"it's\">x</p></div></span><p>y<!-- never closed <p>z",
            "x\ny",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<button>e</button><span class=ad>f<p>g",
            "ad\ng",
        ),
        (
            "<nav>menu</nav><div class='top-ad'>buy</div><article></article><footer>end",
            "",
        ),
        (
            "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>Body "
            "<a href=x>link</a></p><aside>aside</aside><form>form</form><section id=comments>"
            "<article>a comment that is far longer than the article</article></section></article>",
            "Title\nBody link",
        ),
        (
            "<form><div class='sidebar-layout'><h1>Title</h1><p>Body</p></div></form>",
            "Title\nBody",
        ),
        (
            "<table><tr><td><a href=x>Menu</a><td><h1>Title</h1>Body<td>Buy",
            "Title\nBody",
        ),
        (
            "<div>Site</div><div><h1>Title</h1>a<br> <br>b</div><div>Legal</div>",
            "Title\na\nb",
        ),
        (
            "<div class=header><h1>Site</h1></div><div class=a><h2>Title</h2><div class=b>The body "
            "of it</div><div class=c>End</div><div><div class=d>Sam<p>Nice</div></div></div>More",
            "Title\nThe body of it\nEnd",
        ),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_text_from_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "</p>", "<b>", "<li><div>", "<p>x", "< ", "<ul><li>"]
)
def test_deeply_nested_and_long_pages_are_fully_parsed(unit):
    assert text_of(unit * 30_000 + "<p>the end").endswith("the end")


def test_learns_site_template_from_its_pages(unmerged):
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, rows, expected = Random(1), [], []
    for page_id in range(60):
        title = prose(rng, 4)
        first_paragraph = prose(rng, 30)
        second_paragraph = prose(rng, 25)
        comments = (
            f'<div class="q9"><p>{prose(rng, 20)}</p></div>' for _ in range(page_id % 6)
        )
        notice = ["Try our paper for a month.", "Listen to our stories."][page_id % 2]
        fields = {
            "first": first_paragraph,
            "second": second_paragraph,
            "notice": notice,
            "link": prose(rng, 2),
        }
        fields |= {"number": page_id, "title": title, "comments": "".join(comments)}
        html = OPAQUE_LAYOUT.format(**fields)
        base_url = ["https://herald.example", "HTTP://user@Herald.example:80"][
            page_id % 2
        ]
        rows.append((page_id, f"{base_url}/{page_id}", html))
        expected.append(
            (
                page_id,
                f"{title}\n{first_paragraph}\n{second_paragraph}\nReporting by staff.",
            )
        )
    rows += [(60, "https://elsewhere.example/", rows[0][2]), *[rows[1]] * 40]

    pages_df = with_conflicting_columns(unmerged.createDataFrame(rows, PAGE_SCHEMA))
    actual = collect_sorted_rows(extract_main_text(pages_df).drop("url"))
    assert actual[:-1] == sorted(expected + [expected[1]] * 40)
    assert "Try our paper" in actual[-1][1]


def test_extraction_handles_duplicates_nulls_and_empty_input(spark):
    article = "<div><h1>Title</h1><div><p>The only article of its site.</p></div></div>"
    duplicate_rows = [
        (n, "http://one.example/", f"{article}<!-- {n} -->") for n in range(8)
    ]
    pages_df = spark.createDataFrame(
        [*duplicate_rows, (8, None, article), (None, "", None)], PAGE_SCHEMA
    )
    texts = [text for _, _, text in collect_sorted_rows(extract_main_text(pages_df))]
    assert texts == ["", *["Title\nThe only article of its site."] * 9]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
