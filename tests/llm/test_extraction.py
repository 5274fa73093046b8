"""Tests for main text extraction by wrapper induction. All sites and pages are synthetic."""

import random

import pytest

from firmbook.llm import wrappers
from firmbook.llm.dom import parse_outline
from firmbook.llm.extraction import extract_main_text
from firmbook.llm.wrappers import Slot, TreeMatcher, extract_site_texts
from tests.llm.support import generate_text, table

SCHEMA = "page_id bigint, url string, html string"


def article(seed: int) -> list[str]:
    return [
        generate_text(5, seed),
        *(generate_text(40, seed * 9 + i) for i in range(1, 2 + seed % 4)),
    ]


def make_unlabelled_page(seed: int) -> str:
    """Build a boilerplate-heavy page with no semantic markup to identify the article."""
    title, *paragraphs = article(seed)
    notice = '<div class="q"><p>We have moved.</p></div>' if seed % 2 else ""
    return (
        f'<div class="a"><h1>Site name</h1><p>{generate_text(150, -1)}</p></div>{notice}'
        f'<div class="b"><div class="c"><h1>{title}</h1><div class="d">Print this page</div>'
        f"{''.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}<p>Thanks for reading.</p></div>"
        f'<div class="e"><p>{generate_text(8, 500 + seed)}</p></div></div>'
    )


def alone(html: str) -> str:
    return extract_site_texts([parse_outline(html)])[0]


def test_templates_are_learned_per_host(spark, as_if_large):
    rows = [
        (i, f"https://A.example.org/{i}", make_unlabelled_page(i))
        for i in range(2, 120)
    ]
    rows.append(
        (0, "http://b.example.org/", "<p>Print this page</p><p>Thanks for reading.</p>")
    )

    actual = dict(extract_main_text(table(spark, rows, SCHEMA)).drop("url").collect())

    expected = {i: "\n".join(article(i)) for i in range(2, 120)}
    assert actual == expected | {0: "Print this page\nThanks for reading."}
    assert alone(make_unlabelled_page(3)) != expected[3]


def extract_host_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://example.org/{i}", html) for i, html in enumerate(pages)]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, rows, SCHEMA)).collect())
    ]


def make_div(css_class: str, lines: list[str], extra_html: str = "") -> str:
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    return f'<div class="{css_class}"><h1>{lines[0]}</h1>{body}{extra_html}</div>'


def test_template_detection_uses_all_pages_of_large_host(spark):
    pages, expected = [], []
    for i in range(2000):
        lines = [
            generate_text(num_words, 10_000 + 3 * i + j)
            for j, num_words in enumerate((5, 40, 40))
        ]
        if i % 50 == 0:
            html = make_div(
                "rare", lines, '<div class="d">Print this page</div><p>Thank you.</p>'
            )
        elif i % 25 == 1:
            byline = f"By author {i % 3}"
            html = make_div("signed", lines, f'<p class="by">{byline}</p>')
            lines.append(byline)
        else:
            html = make_div("usual", lines, "<p>On most pages.</p>" * (i % 6 > 0))
        pages.append(html)
        expected.append("\n".join(lines))

    actual = extract_host_texts(spark, pages)

    assert extract_site_texts(list(map(parse_outline, pages))) == expected
    assert (
        sum(
            text != expected_text
            for text, expected_text in zip(actual, expected, strict=True)
        )
        == 0
    )


def test_main_slot_selection_uses_all_pages_of_host(spark):
    bodies = [generate_text(60, i) for i in range(300)]
    pages = [
        f'<div class="x"><p>{body}</div><div class="y"><p>{generate_text(3 if i else 3000, 1000 + i)}'
        for i, body in enumerate(bodies)
    ]
    assert extract_host_texts(spark, pages) == bodies


def test_near_duplicates_across_large_host_are_not_boilerplate(spark):
    title, lead, *paragraphs = article(3)
    words = lead.split()
    near_duplicates = [
        [
            title,
            " ".join([*words[: i % 40], f"edit{i}", *words[i % 40 + 1 :]]),
            *paragraphs,
        ]
        for i in range(400)
    ]
    actual = extract_host_texts(
        spark, [make_div("x", lines) for lines in near_duplicates]
    )
    assert actual == ["\n".join(lines) for lines in near_duplicates]


def test_removes_boilerplate_identified_by_markup():
    html = """<html><head><title>T</title><script>var t="</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
        <div id="cookieNotice">Cookies</div>
        <form><main><article><header><h1>Title</h1>By me</header>
        <p>One <b>bo</b>ld &amp; <a href="/x">linked</a>\n\t word&#33;<!-- no --><p><b>Two<br>Three
        <div class="ad-slot">Buy</div><ul><li>Four<li>Five &lt;p&gt;</ul><p hidden>no</p>
        <ul><li><a href="/1">Next</a></ul><form><label>Mail</label></form><style>p{}</style>
        <section class="comments"><article>First!</article></section></article>
        <aside>More</aside></main></form><footer>&copy; us</footer>"""
    assert alone(html) == "Title\nOne bold & linked word!\nTwo\nThree\nFour\nFive <p>"


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{noise}</div><h2>{title}</h2><div class='x'>{body}</div>",
        "<div class='t'><h1>{title}</h1></div><div class='x'>{body}</div><div>{noise}</div>",
        "<div class='entry-header'><div><h1>{title}</h1>{noise}</div></div><div>{body}</div>",
        "<main><h1>{title}</h1><article>{body}</article><div>{noise}</div></main>",
        "<article><h2>{title}</h2>{body}</article><article><h2>Next</h2>{noise}</article>",
        "<table><tr><td><a href='/'>{noise}</a><td><h1>{title}</h1>{body}<td>{noise}</table>",
    ],
)
def test_extracts_article_from_single_page_host(layout):
    title, *paragraphs = article(3)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    assert alone(
        layout.format(title=title, body=body, noise=generate_text(9, 0))
    ) == "\n".join(article(3))


@pytest.mark.parametrize("pages", [1, 8])
@pytest.mark.parametrize(
    "layout",
    [
        "<form><nav>{noise}</nav><div>{title}{lead}{body}</div><input name='q'></form>",
        "<div class='content-sidebar-wrap'><div>{title}{lead}{body}</div><aside>{noise}</div>",
        "<div>{title}{lead}{body}</div><form><h1>Write to us</h1>{noise}</form>",
        "<div class='x'>{title}{lead}</div><div id='ad'>{noise}</div><div class='x'>{body}</div>",
        "<div class='x'>{title}{lead}</div><div class='y'>{body}</div><div>{noise}</div>",
        "<div class='x'>{title}{lead}{body}</div><div class='x'><h3>More</h3>{noise}</div>",
        "<div>{title}{lead}{body}</div><div><h3>Comments</h3>{comments}</div>",
        "<div>{title}{lead}{body}<section><h2>9 Kommentare:</h2>{comments}</section></div>",
    ],
)
def test_extracts_nested_split_and_commented_articles(layout, pages):
    articles = [article(4 * i + 3) for i in range(pages)]
    outlines = []
    for seed, (title, lead, *paragraphs) in enumerate(articles, 1000):
        html = layout.format(
            title=f"<h1>{title}</h1>",
            lead=f"<p>{lead}</p>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            noise=f"<p>{generate_text(36, seed)}</p>",
            comments="".join(
                f"<div><p>{generate_text(60, seed * i)}</p></div>" for i in range(2, 9)
            ),
        )
        outlines.append(parse_outline(html))
    assert extract_site_texts(outlines) == ["\n".join(lines) for lines in articles]


def test_keeps_section_about_comments_and_drops_standalone_form():
    section = "<section><h2>Comments</h2><p>They start with #.</p></section>"
    assert alone(f"<article>{section}</article>") == "Comments\nThey start with #."
    assert alone("<form><h1>Sign in</h1><p>Type your name.</p><input></form>") == ""


def test_near_duplicates_and_common_lines_are_not_boilerplate():
    def make_page(lines: list[str]) -> str:
        return f"<article>{''.join(f'<p>{line}' for line in lines)}</article>"

    near_duplicates = [article(3) + [f"Edition {i}"] for i in range(9)]
    shared_line_articles = [
        article(i) + ["A popular line."] * (i % 3 == 0) for i in range(30)
    ]
    for site in (near_duplicates, shared_line_articles):
        outlines = [parse_outline(make_page(lines)) for lines in site]
        assert extract_site_texts(outlines) == ["\n".join(lines) for lines in site]


def test_tree_matching_respects_order_and_weight():
    wrapper = Slot(
        "body", "", [Slot("div", ""), Slot("div", "", [Slot("h2", ""), Slot("p", "")])]
    )
    page = parse_outline("<div><h2>a</h2><ul><li>b</ul><p>c</div><div>d</div>")
    assert TreeMatcher().match(wrapper, page) == (4, [(1, 0)])


@pytest.mark.parametrize("noticed", [range(150), [75]])
def test_removes_repeated_notice_inside_long_pages(noticed):
    articles = [
        [generate_text(12, 1000 * page + i) for i in range(300)] for page in range(6)
    ]
    outlines = []
    for page, lines in enumerate(articles):
        tags = ["h2", "p"] * 150
        tags[0] = tags[-1] = ("h3", "pre", "h4")[page % 3]
        blocks = [f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines)]
        for i in noticed:
            blocks[2 * i] += '<div class="d">Print this page</div>'
        outlines.append(parse_outline("".join(blocks)))
    assert extract_site_texts(outlines) == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize("seed", range(5))
def test_long_list_alignment_score_matches_full_dp_table(seed, monkeypatch):
    def to_slot(node) -> Slot:
        return Slot(node.tag, node.names, list(map(to_slot, node.children)))

    rng = random.Random(seed)
    fragments = [
        "<p>a</p>",
        "<h2>a</h2>",
        "<div><h2>a</h2><p>b</div>",
        "<div><p>a<pre>b</pre></div>",
    ]
    template_page, page = (
        parse_outline("".join(rng.choices([*fragments, unique_fragment], k=300)))
        for unique_fragment in ("<h3>a</h3>", "<h4>a</h4>")
    )
    wrapper = to_slot(template_page)
    score, pairs = TreeMatcher().match(wrapper, page)
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))
    monkeypatch.setattr(wrappers, "_TABLE_CELLS", 300 * 300)
    assert score == TreeMatcher().match(wrapper, page)[0]


def test_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(6000)]
    tags = random.Random(0).choices(("p", "h2", "pre"), k=len(lines))
    long_page = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "bare & <3"),
        (None, None, "<p>a<![x]>b"),
    ]
    rows += [(4, "//h", "<div>" * 3000 + "deep")] * 2 + [
        (i, "//i", long_page) for i in (5, 6)
    ]

    actual = extract_main_text(table(spark, rows, SCHEMA)).collect()

    texts = [
        "",
        "",
        "bare & <3",
        "ab",
        "deep",
        "deep",
        "\n".join(lines),
        "\n".join(lines),
    ]
    expected = [
        (page_id, url, text)
        for (page_id, url, _), text in zip(rows, texts, strict=True)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("ending", ["<a ", "<!--", "</", "<?"])
def test_drops_unterminated_markup(ending):
    assert alone("<p>Cut off &amp" + ending * 100_000) == "Cut off &"


@pytest.mark.parametrize("seed", range(5))
def test_malformed_html_does_not_raise(seed):
    rng = random.Random(seed)
    tags = "p div li a b td tr table h1 nav article script svg span form br".split()
    fragments = [
        "<",
        ">",
        "&",
        "&#x",
        "<!",
        "<![",
        "<!--",
        "'",
        "word ",
        "<i hidden>",
        "<p hidden>",
    ]
    fragments += [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    pages = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    assert len(extract_site_texts(list(map(parse_outline, pages)))) == len(pages)


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []
