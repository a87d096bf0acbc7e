"""Test main text extraction on synthetic sites with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.html_extraction import extract_main_text
from starcast.llm.page_outline import FURNITURE, parse_outline
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_passthrough_preserved,
    generate_text,
    with_passthrough_columns,
)

PAGE_SCHEMA = "url string, html string, expected string"


def generate_nonsemantic_site(rng, host, n_pages):
    """Yield pages without semantic markup, so only comparing pages can identify boilerplate."""
    legal_text = generate_text(rng, 300)
    ads = [generate_text(rng, 10) for _ in range(n_pages // 5)]
    for i in range(n_pages):
        title, intro, list_item, outro = (generate_text(rng, 12) for _ in range(4))
        list_html = f"<ul><li>{list_item}</ul>" * (i % 3 == 0)
        html = f"""
            <div><ul><li>Home<li>About us<li>All other sections</ul><div>{i}</div></div>
            <div><h2>{title}</h2><p>{intro}{list_html}<p>A line that every article has.
                 <div>Tell a friend</div><p>{outro}</div>
            <div>{ads[i % len(ads)]}</div><div>{legal_text}</div>Made with care"""
        lines = [
            title,
            intro,
            *[list_item] * bool(list_html),
            "A line that every article has.",
            outro,
        ]
        yield f"http://{host}/{i}", html, "\n".join(lines)


def generate_recipe_site(rng, host, n_pages, tag):
    """Yield articles whose headings, lists and tables use values repeated across the site."""
    items, courses = (
        [f"{generate_text(rng, 2)} {i}" for i in range(n)] for n in (300, 6)
    )
    ads = [generate_text(rng, 10) for _ in range(n_pages // 5)]
    for i in range(n_pages):
        course = courses[i % 6]
        body = generate_text(rng, 40)
        ingredients = rng.sample(items, 8)
        cells = [f"{i % 20} min", f"serves {i % 7}"]
        html = f"""
            <div>Home</div>
            <{tag}><h2 class="course">{course}</h2><p>{body}<ul><li>{"<li>".join(ingredients)}</ul>
                <div><table><tr><td>{"<td>".join(cells)}</table></div><div>Print this</div></{tag}>
            <div>{ads[i % len(ads)]}</div>"""
        yield f"http://{host}/{i}", html, "\n".join(
            [course, body, *ingredients, *cells]
        )


def assert_extracted(spark, rows, **options):
    pages_df = with_passthrough_columns(
        create_small_dataframe(spark, PAGE_SCHEMA, rows).repartition(3)
    )
    result = extract_main_text(pages_df, **options).collect()
    assert len(result) == len(rows)
    assert [row.text for row in result] == [row.expected for row in result]
    assert_passthrough_preserved(result)


def test_style_tree_removes_site_boilerplate_without_markup_hints(spark, as_if_huge):
    rng = random.Random(1)
    rows = [
        *generate_nonsemantic_site(rng, "big.test", 60),
        *generate_nonsemantic_site(rng, "small.test", 6),
    ]
    other_site_html = "<div>Tell a friend</div><div>Made with care</div>"
    rows += [
        *[rows[0]] * 40,
        ("http://other.test/", other_site_html, "Tell a friend\nMade with care"),
    ]
    assert_extracted(spark, rows, trust_markup=False)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_repeated_article_content_for_any_host_size(spark, tag):
    rng = random.Random(3)
    rows = [
        row
        for n in (5, 100, 3000)
        for row in generate_recipe_site(rng, f"of{n}.test", n, tag)
    ]
    assert_extracted(spark, rows)


def test_handles_semantic_markup_and_edge_cases(spark):
    rng = random.Random(2)
    rows = []
    for i in range(8):
        body = generate_text(rng, 20)
        noise = generate_text(rng, 60)
        html = f"""<title>{noise}</title><nav>{noise}</nav><div>{noise}</div>
            <article><p>{body}</p><div>Print this</div><div class="ad">{noise}</div></article>
            <section id="comments"><article>{noise}</article></section>"""
        rows.append((f"http://news.test/{i}", html, body))
    long_text = generate_text(rng, 200_000)
    duplicate_html = "<div><p>Same</p><ul><li>everywhere</ul></div>"
    rows += [
        ("http://news.test/", None, ""),
        (None, "", ""),
        ("x", f"<p>{long_text}", long_text),
    ]
    rows += [
        (url, duplicate_html, "Same\neverywhere")
        for url in ("a://b/1", "a://b/2", "a://b/2", None)
    ]
    rows += [
        ("a://deep/", "<div>" * 3000 + "floor", "floor"),
        ("a://c/", "<nav>menu</nav>", ""),
    ]
    assert_extracted(spark, rows)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;amp; &#233;\n <b>b</b>c<br>d", ["a &amp; é bc", "d"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            "<p>a <span class=ad>buy</span>b<p hidden>c<p style='display: none'>d<p>e",
            ["a b", "e"],
        ),
        ("<header>site</header><article><header><h1>t</h1></header><footer>f", ["t"]),
        (
            "<form><div class=has-sidebar><h1>title</h1>story<div id=sidebar>x",
            ["title", "story"],
        ),
        (
            "<p>story</p><form>Your name</form><div role=navigation>menu</div>",
            ["story"],
        ),
        ("</div></p>1 < 2 <![if x]><![unknown[y]]>z", ["1 < 2 z"]),
        ("<h2 id=related-work>a</h2><pre>b <i class=comment># c</i>", ["a", "b # c"]),
        ('<p>cut short<a href="x', ["cut short"]),
        pytest.param(f"a&#{'9' * 5000};" + "<!--" * 50_000, ["a\ufffd"], id="endless"),
    ],
)
def test_parse_outline_separates_content_from_boilerplate(html, expected):
    nodes, blocks = parse_outline(html)
    assert [
        text for node_idx, text in blocks if nodes[node_idx].role != FURNITURE
    ] == expected


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<|</|<!|<![|>|&#|9|;|--|=|'|p|div|li|nav|svg|h1|x| ".split("|")
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes, blocks = parse_outline("".join(fragments))
    assert all(node.parent < i for i, node in enumerate(nodes))
    assert all(text and node_idx < len(nodes) for node_idx, text in blocks)
