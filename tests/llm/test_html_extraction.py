"""Tests for HTML block splitting, BiLSTM gradients and main text extraction on unseen pages."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import random_text
from townscope.llm.html_blocks import split_blocks
from townscope.llm.html_extraction import extract_main_text, fit_labeller
from townscope.llm.lstm import BiLstm
from townscope.sources.local import create_local_df

SIMPLE_LAYOUT = "<nav>{menu}</nav><div class=ad>{junk}</div><article>{body}</article><footer>{junk}</footer>"
UNMARKED_LAYOUT = "<div>{menu}</div><div>{junk}</div><div>{body}</div><div>{junk}</div>"
CLUTTERED_LAYOUT = (
    '<body class="has-sidebar"><header><h1>{junk}</h1>{menu}</header><p id="cookie-notice">{junk}'
    '<main><article>{body}<div class="share"><p>{junk}</div></article><form><p>{junk}</form>'
    '<section id="comments"><h2>{junk}</h2><article><p>{junk}</article></section></main>'
    "<aside><p>{junk}</p></aside><footer><p>{junk}</footer>"
)

MISLEADING_LAYOUTS = {
    "wrapper": '<div class="content-sidebar-wrap"><article>{body}</article><aside>{junk}</aside>',
    "state class": '<nav>{menu}</nav><article class="post comments-open">{body}</article>',
    "form": f"<body><form>{SIMPLE_LAYOUT}</form></body>",
    "camel case": '<main>{body}<div id="commentList"><p>{junk}</p></div></main>',
    "teasers": "<main><article>{body}</article></main><aside><article><p>{junk}</article></aside>",
    "blog": (
        '<div id="page" class="off-canvas-menu"><div id="masthead">{junk}</div>'
        '<div class="entry-content">{body}</div><div class="entry-footer">{junk}</div>'
        '<ol class="comment-list"><li><div class="comment-content"><p>{junk}</div></ol></div>'
    ),
    "roles": (
        '<div role="navigation">{menu}</div><div role="main">{body}<div id="gpt-ad-7">{junk}</div>'
        '</div><div role="contentinfo"><p>{junk}</p></div>'
    ),
    "table": '<form><table><tr><td class="menu">{menu}<td id="content">{body}</table></form>',
}


# Some of this markup is deliberately malformed.
@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<br>d\n e<P>f", ["a bc d e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp; &#233;&#x1F600; 1 < 2",
            ["<i> &amp; é😀 1 < 2"],
        ),
        ("</div>a<ul><li>b<li>c<ul><li>d</ul>e</ul>f<hr>g", list("abcdefg")),
        ("<p>a<span class='ad'>b</span>c<script>never closed", ["abc"]),
        ("<p title='a hidden b'>a <button>b</button><i hidden>c</i>d", ["a d"]),
        ("<p style='display: none'>a<p>b", ["b"]),
        ("<div><b>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ("<svg id=a />b<svg><text>c</text></svg>&#" + "9" * 5000 + ";", ["b\ufffd"]),
        ("", []),
    ],
    ids=range(10),
)
def test_splits_html_into_text_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(5.0 * param.astype(float) for param in BiLstm.random(3, 2, rng).parameters)
    )
    inputs = rng.standard_normal((8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    targets = np.array([0, 1, 1, np.nan, 0, 1, 0, 1])

    def compute_loss() -> float:
        logits = network.logits(inputs, offsets)
        return np.nansum(np.logaddexp(0, logits) - targets * logits)

    for parameter, gradient in zip(
        network.parameters, network.gradients(inputs, offsets, targets)
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_logits_match_reference_forward_pass():
    rng = np.random.default_rng(2)
    network = BiLstm.random(3, 2, rng)
    inputs = 5 * rng.standard_normal((9, 3))

    def run_lstm(rows: np.ndarray, direction: int) -> list[float]:
        hidden = np.zeros(2)
        cell = np.zeros(2)
        outputs = []
        for row in rows:
            preactivation = (
                row @ network.entry[direction] + hidden @ network.recurrent[direction]
            )
            candidate, *gates = np.split(preactivation, 4)
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-gate)) for gate in gates
            )
            cell = input_gate * np.tanh(candidate) + forget_gate * cell
            hidden = output_gate * np.tanh(cell)
            outputs.append(hidden @ network.readout[direction])
        return outputs

    expected = [
        np.add(run_lstm(rows, 0), run_lstm(rows[::-1], 1)[::-1])
        for rows in np.split(inputs, [2, 8])
    ]
    assert network.logits(inputs, np.array([0, 2, 8, 9])) == pytest.approx(
        np.concatenate(expected)
    )


def test_context_is_bidirectional_and_does_not_leak_across_pages():
    rng = np.random.default_rng(1)
    network = BiLstm.random(3, 4, rng)
    inputs = np.ones((7, 3))
    offsets = np.array([0, 5, 7])
    base_logits = network.logits(inputs, offsets)
    inputs[2] = -1
    assert (
        list(network.logits(inputs, offsets) != base_logits) == [True] * 5 + [False] * 2
    )


def page(rng: random.Random, template: str, num_paragraphs: int) -> tuple[str, str]:
    blocks = [
        random_text(rng, 4),
        *(random_text(rng, rng.randrange(1, 60)) for _ in range(num_paragraphs)),
    ]
    menu = "".join(
        f'<li><a href="/">{random_text(rng, 1)}</a>' for _ in range(rng.randrange(3, 8))
    )
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    return template.format(
        menu=f"<ul>{menu}</ul>", junk=random_text(rng, 9), body=body
    ), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(10)
    pages = [page(rng, SIMPLE_LAYOUT, rng.randrange(1, 12)) for _ in range(60)] + [
        (None, ""),
        ("", ""),
    ]
    return fit_labeller(create_local_df(spark, pages, "html string, text string"))


@pytest.mark.parametrize(
    "template",
    [SIMPLE_LAYOUT, UNMARKED_LAYOUT, CLUTTERED_LAYOUT, *MISLEADING_LAYOUTS.values()],
    ids=["plain", "unmarked", "busy", *MISLEADING_LAYOUTS],
)
def test_extracts_articles_from_unseen_pages(spark, labeller, template):
    rng = random.Random(11)
    pages = [page(rng, template, count) for count in (*range(1, 30), 5000)]
    pages_df = create_local_df(spark, pages, "html string, article string")
    rows = collect_rows(extract_main_text(pages_df, labeller, keep=["article"]))
    assert sum(article == text for article, text in rows) == len(pages)


def test_keeps_lists_tables_and_links_inside_article(spark, labeller):
    body = "<header><h1>a</h1></header><h2>b</h2><ul><li><a>c</a></ul>"
    body += "<table><td>d</table><pre>e</pre>f"
    html = SIMPLE_LAYOUT.format(menu="<a>home</a>", junk="buy now", body=body)
    result_df = extract_main_text(
        create_local_df(spark, [(html,)], "html string"), labeller, keep=[]
    )
    assert_rows(result_df, [("\n\n".join("abcdef"),)])


def test_keeps_content_with_boilerplate_like_ids_and_classes(spark, labeller):
    body = '<h1>a</h1><p>b <a class="related-link">c</a> d</p>'
    body += '<section id="social-impact"><h2>e</h2><p>f</p></section><h2 id="cookies">g</h2><p>h'
    html = SIMPLE_LAYOUT.format(menu="<a>home</a>", junk="buy now", body=body)
    pages_df = create_local_df(
        spark, [(html, 1, 2)], "html string, pages int, `_0` int"
    )
    expected_text = "\n\n".join(["a", "b c d", *"efgh"])
    assert_rows(extract_main_text(pages_df, labeller), [(html, 1, 2, expected_text)])


def test_keeps_text_without_semantic_markup(spark, labeller):
    long_text = random_text(random.Random(14), 70)
    cases = [
        ("just some text",) * 2,
        (
            f"<div>{long_text}</div><div>{long_text}</div>",
            f"{long_text}\n\n{long_text}",
        ),
    ]
    pages_df = create_local_df(spark, [case[:1] for case in cases], "html string")
    assert_rows(extract_main_text(pages_df, labeller), cases)


def test_returns_empty_text_for_pages_without_content(spark, labeller):
    htmls = [None, None, "", "<script>x</script>", "<nav><a>home</a></nav>"]
    pages_df = create_local_df(
        spark, [(html, "stale") for html in htmls], "html string, text string"
    )
    assert_rows(extract_main_text(pages_df, labeller), [(html, "") for html in htmls])
