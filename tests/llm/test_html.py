"""Test HTML parsing, BiLSTM gradients, and main text extraction on held-out synthetic pages."""

import html
import os
import random
import re
from itertools import compress

import numpy as np
import pyarrow.parquet as pq
import pytest

from gaugeline.llm.html.blocks import parse_page
from gaugeline.llm.html.extraction import LabellerTrainer
from gaugeline.llm.html.lstm import Batch, BiLstm, train
from gaugeline.llm.html.markup import weak_labels, classify_zones
from gaugeline.llm.queries import main_texts
from tests.llm.made_up import collect_by_id, make_texts_df, generate_text

LAYOUTS = {
    "tags": (
        "<header><p>{note}</p><nav>{menu}</nav></header><main><article><header>{headline}</header>{first}"
        "<aside>{advert}</aside>{rest}</article><section id=comments>{comments}</section></main>"
        "<aside>{menu}</aside><form>{note}<button>Go</button></form><footer>{note}</footer>"
    ),
    "names": (
        "<div class='page has-sidebar'><div id=cookieNotice>{note}</div><div class=menu>{menu}</div>"
        "<div class=post>{headline}{first}<div class=ad-slot>{advert}</div>{rest}</div>"
        "<div class=comment-list>{comments}</div><div class=sidebar>{menu}</div><div id=footer>{note}</div></div>"
    ),
    "plain": (
        "<div><p>{note}</p><div>{menu}</div></div><div><div>{headline}{first}{rest}</div><div>{comments}</div></div>"
        "<div>{menu}</div><div>{note}</div>"
    ),
    "table": "<table><tr><td>{menu}<td>{headline}{first}{rest}<tr><td>{note}</table>",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    headline, *paragraphs = [
        generate_text(rng, 5),
        *(
            f"{generate_text(rng, rng.randint(15, 60))}."
            for _ in range(rng.randint(3, 9))
        ),
    ]
    paragraphs.insert(2, f"{generate_text(rng, 2)}.")
    parts = {
        "headline": f"<h1>{headline}</h1>",
        "first": f"<p>{paragraphs[0]}</p>",
        "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        "menu": "<ul>"
        + "".join(
            f"<li><a href=/>{generate_text(rng, 2)}</a>"
            for _ in range(rng.randint(3, 6))
        )
        + "</ul>",
        "comments": "".join(
            f"<div><p>{generate_text(rng, 25)}.</p></div>"
            for _ in range(rng.randint(0, 4))
        ),
        "advert": generate_text(rng, 8),
        "note": generate_text(rng, 10),
    }
    return f"<html><body>{LAYOUTS[layout].format(**parts)}", "\n".join(
        [headline, *paragraphs]
    )


def make_pages_df(spark, pages: list[tuple[str, str]]):
    return make_texts_df(
        spark, [markup for markup, _ in pages], "page_id"
    ).withColumnRenamed("text", "html")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        ("plain  text\n", ["plain text"]),
        ("<p>a<b>b</b> &amp;lt; &#x1F600;&nbsp;c<br>d<p>e", ["ab &lt; 😀 c", "d", "e"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- x -->a<svg><text>s</text></svg>b",
            ["ab"],
        ),
        ("</div><ul><li>a<li>b</ul></b>c", ["a", "b", "c"]),
        ("<![bogus[ x ]]>a < b <p", ["a < b"]),
        ("<P title='a>b' CLASS=x>c<svg/>d</P><SCRIPT>never closed <p>e", ["cd"]),
        pytest.param(
            "&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="overlong"
        ),
        pytest.param("a" + "<b c='" * 100_000 + "<!--" * 100_000, ["a"], id="unclosed"),
        pytest.param(
            "<div>" * 30_000 + "deep" + "</span>" * 30_000, ["deep"], id="deep"
        ),
    ],
)
def test_parse_page_extracts_text_blocks(markup, blocks):
    page = parse_page(markup)
    assert [block.text for block in page.blocks] == blocks
    assert len(weak_labels(page, classify_zones(page))) == len(blocks)


@pytest.mark.parametrize(
    "markup",
    [
        "<div class=story><p>one</div><div class=ad>no</div><div class=story><p>two</div><div>no</div>",
        "<article class='post tag-social'><h1>one</h1><p>two</article><aside>a sidebar that is far longer</aside>",
        "<form><nav><a>no</a></nav><main><p>one<ul><li><a>no</a></ul><p style='display: none'><a>no</a><p>two</form>",
        "<header><h1>no</h1></header><h1>one</h1><article>two</article><div id=comments><article>no, no</article>",
    ],
)
def test_weak_labels_select_main_content(markup):
    page = parse_page(markup)
    assert [
        block.text
        for block in compress(page.blocks, weak_labels(page, classify_zones(page)))
    ] == ["one", "two"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm.initial(3, 2, rng, np.float64)
    for weight in network.weights:
        weight += rng.normal(0, 0.5, weight.shape)
    batch = Batch(
        rng.normal(size=(9, 3)), np.array([2, 0, 6, 1]), rng.integers(0, 2, 9)
    )

    def compute_loss() -> float:
        log_odds = network.log_odds(batch.inputs, batch.lengths)
        return np.mean(np.logaddexp(0, log_odds) - batch.labels * log_odds)

    for weight, gradient in zip(network.weights, network.gradients(batch), strict=True):
        for index in np.ndindex(weight.shape):
            loss_before = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_lstm_uses_bidirectional_context():
    rng = np.random.default_rng(2)

    def generate_span_batch() -> Batch:
        bounds = np.sort(rng.choice(20, (16, 2)), axis=1)
        inputs = np.stack(
            [np.arange(20) == bounds[:, [side]] for side in (0, 1)], axis=2
        )
        labels = (np.arange(20) >= bounds[:, [0]]) & (np.arange(20) <= bounds[:, [1]])
        return Batch(
            inputs.reshape(-1, 2).astype(np.float32), np.full(16, 20), labels.ravel()
        )

    network = train([generate_span_batch() for _ in range(50)], 2, 8, 200, 0.05, 0)
    test_batch = generate_span_batch()
    assert (
        np.mean(
            (network.log_odds(test_batch.inputs, test_batch.lengths) > 0)
            == test_batch.labels
        )
        > 0.98
    )


def test_main_texts_query_extracts_each_article(spark, sample_data):
    expected = []
    for page in pq.read_table(os.path.join(sample_data, "pages.parquet")).to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(main_texts(spark, sample_data).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("trained_on", "exact_share"), [(list(LAYOUTS), 1.0), (["tags", "names"], 0.9)]
)
def test_extraction_generalizes_to_unseen_pages_and_layouts(
    spark, trained_on, exact_share
):
    rng = random.Random(3)
    labeller = LabellerTrainer().fit(
        make_pages_df(
            spark, [generate_page(rng, rng.choice(trained_on)) for _ in range(200)]
        )
    )
    for layout in ("tags", "names", "plain"):
        pages = [generate_page(rng, layout) for _ in range(50)]
        texts = collect_by_id(
            labeller.extract(make_pages_df(spark, pages)), "text", "page_id"
        )
        assert (
            np.mean(
                [
                    texts[page_id] == article
                    for page_id, (_, article) in enumerate(pages)
                ]
            )
            >= exact_share
        )


def test_model_trained_on_one_layout_removes_unseen_boilerplate(spark, sample_data):
    labeller = LabellerTrainer().fit(
        spark.read.parquet(os.path.join(sample_data, "pages.parquet"))
    )
    rng = random.Random(4)
    pages = [generate_page(rng, layout) for layout in ("tags", "names") * 50]
    for boilerplate in (
        "<aside><p>{}</aside>",
        "<form><p>{}</form>",
        "<div class=comments><h2>Said</h2><p>{}</div>",
    ):
        lines = [
            generate_text(rng, 5),
            f"{generate_text(rng, 40)}.",
            generate_text(rng, 3),
            f"{generate_text(rng, 30)}.",
        ]
        template = "<article><h1>{}</h1><p>{}<ul><li>{}</ul>{inside}<p>{}</article>"
        pages.append(
            (
                template.format(
                    *lines, inside=boilerplate.format(f"{generate_text(rng, 30)}.")
                ),
                "\n".join(lines),
            )
        )
    texts = collect_by_id(
        labeller.extract(make_pages_df(spark, pages)), "text", "page_id"
    )
    assert texts == {page_id: article for page_id, (_, article) in enumerate(pages)}
