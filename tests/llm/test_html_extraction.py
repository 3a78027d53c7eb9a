"""Test that article text is extracted exactly from synthetic page layouts."""

from __future__ import annotations

import random

import pytest

from lanewise.functions import relational
from lanewise.functions.literals import create_small_df
from lanewise.llm.html_extraction import extract_main_text, extract_page_text
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import prose, with_conflicting_columns

# The last two layouts have no semantic tags or class names, so only template detection can
# separate their content from boilerplate.
LAYOUTS = {
    "semantic.test": """
        <header><h1>Site</h1></header><nav>{links}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<div class='share-bar'>{note}</div>
        </article><section id=comments>{comments}</section></main>
        <aside>{side}</aside><form>Search</form><footer>{note}</footer>""",
    "named.test": """
        <div class="page has-sidebar"><div class="topMenu">{links}</div><h1>{title}</h1>
        <div class="post-{number}">{body}</div><div class="sidebar"><p>{side}</p></div></div>""",
    "cryptic.test": """
        <div class="k1"><h1>Site</h1>{links}</div>
        <div class="m"><h1>{title}</h1>{body}<div class="q">Tell a friend</div>
        <ul class="w"><li>{links}</ul></div><div class="z"><p>{side}</div>
        <div class="y">{comments}</div><div class="f">{small_print}</div>""",
    "tables.test": """
        <table><tr><td>{links}<td><h1>{title}</h1>{body}<td><p>{side}<tr><td>{note}</table>""",
}


def generate_page(rng: random.Random, layout: str, page_id: int) -> tuple[str, str]:
    def random_text(num_words: int) -> str:
        return " ".join(prose(rng, num_words))

    title = random_text(4)
    paragraphs = (
        [random_text(40) for _ in range(rng.randint(2, 6))]
        if page_id % 4
        else [random_text(2)]
    )
    html = layout.format(
        number=page_id,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        links="".join(f'<a href="/{word}">{word}</a> ' for word in prose(rng, 9)),
        comments="".join(
            f'<div class="c"><p>{random_text(25)}</div>'
            for _ in range(rng.randrange(9))
        ),
        side=random_text(50),
        note=random_text(6),
        small_print="The same small print. " * 60,
    )
    return html, "\n\n".join([title, *paragraphs])


def run_extraction(spark, pages) -> list[tuple]:
    df = create_small_df(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)
    return rows(
        extract_main_text(
            with_conflicting_columns(df).selectExpr("*", "1 AS text", "2 AS host")
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [relational.MAX_BROADCAST_BYTES, 0])
def test_templates_extract_articles_even_when_shorter_than_sidebar(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, pages, expected = random.Random(17), [], []
    for host, layout in [
        *LAYOUTS.items(),
        *(("mixed.test", markup) for markup in LAYOUTS.values()),
    ]:
        for page_id in range(len(pages), len(pages) + 12):
            html, text = generate_page(rng, layout, page_id)
            pages.append((page_id, f"https://{host}/{page_id}", html))
            expected.append((*pages[-1][:2], text))
    assert sorted(run_extraction(spark, pages)) == expected
    assert (
        sum(extract_page_text(page[2]) != row[2] for page, row in zip(pages, expected))
        > 20
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp;\n b&#233;&#x41;<b>c</b><br>d<p>&lt;p&gt; 1 < 2",
            "a & béAc d\n\n<p> 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            "yes",
        ),
        (
            '<article title="a>b"><ul><li>a<li>b</ul>c<hr>d</article><div>e</div>',
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<p>a <span class=ad>b <span>c</span> d</span>e<button>f</button><p hidden>g",
            "a e",
        ),
        ("<article><p><a href=x>only a link</a></article>", "only a link"),
        ("<article><p>twice<p>twice</div></p></article>", "twice\n\ntwice"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<p>kept<script>never closed <p>lost", "kept"),
        pytest.param("<div>" * 5000 + "deep" + "<a " * 5000, "deep", id="deep"),
    ],
)
def test_extract_page_text_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


def test_handles_invalid_duplicate_and_very_long_pages(spark):
    long_text = " ".join(["word"] * 200_000)
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "no host", "<p></p>", ""),
        (3, None, long_text, long_text),
    ]
    cases += [
        (
            4,
            "x://copies.test/",
            "<div><h1>Same</h1><p>text</div><nav>a</nav>",
            "Same\n\ntext",
        )
    ] * 5
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert_same_rows(actual, [(*case[:2], case[3]) for case in cases])
    assert run_extraction(spark, []) == []
