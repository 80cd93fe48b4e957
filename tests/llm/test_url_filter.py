"""Tests for URL rules and learned path templates. All URLs are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm import brute_force
from townscope.llm.queries import URL_RULES
from townscope.llm.url_filter import Rule, apply_rules, classify_urls, learn_templates
from townscope.sources.local import create_local_df


def test_applies_longest_matching_rule(spark):
    expected = [
        (
            "HTTP://M.Example.ORG/es/1?q=/x",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=x://b.com/de/", "example.org", "", None, None),
        ("x://É.COM/de/\n1", "É.com", "/de/\n1", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = create_local_df(spark, [row[:1] for row in expected], "url string")
    assert_rows(apply_rules(urls_df, URL_RULES), expected)


def test_templates_generalise_merge_and_block_urls(spark):
    def shop_url(path: str) -> str:
        return f"https://shop.test{path}"

    labelled = [
        (shop_url(f"/{segment}/{n}.html"), n == 0)
        for segment in ("en", "fr")
        for n in range(19)
    ]
    labelled += [
        (shop_url(f"/{segment}/{'x' * n}"), True)
        for segment in ("ads", "go")
        for n in range(1, 10)
    ]
    labelled += [(shop_url(f"/help/{n}"), None) for n in range(5)]
    labelled += [("https://blog.test/ads/x", True), (None, None)]
    unlabelled = {
        shop_url("/ads/never-labelled"): ("/{go,...}/*", 19 / 20, "block"),
        shop_url("/en/9f86d081-884c.html"): ("/{fr,...}/*.html", 3 / 40, "allow"),
        shop_url("/help/77"): ("/help/*", 0.5, "allow"),
        "https://blog.test/ads/y": ("/ads", 2 / 3, "allow"),
        "https://deep.test" + "/a" * 5000: ("/a" * 5000, 0.5, "allow"),
        None: ("", 0.5, "allow"),
    }
    training_df = create_local_df(
        spark, labelled + [(url, None) for url in unlabelled], "url string, bad boolean"
    )
    templates = learn_templates(training_df)

    cases = [*unlabelled.items(), *[("https://new.test/a", (None, None, "allow"))] * 2]
    urls_df = create_local_df(spark, [(url,) for url, _ in cases], "url string")
    name_collision_df = urls_df.withColumns(
        {name: F.lit(7) for name in ("shape", "_learned", "verdict")}
    )
    assert_rows(
        classify_urls(name_collision_df, templates).select(
            "url", "template", "purity", "verdict", "shape"
        ),
        [(url, *outcome, 7) for url, outcome in cases],
    )


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule("allow", "a.com", "/"), Rule("block", "com", "/de")]
    result_df = apply_rules(
        create_local_df(spark, [("http://a.com/de/",)], "url string"), rules
    )
    assert_rows(result_df.select("rule", "verdict"), [("com/de", "block")])


@pytest.mark.parametrize("depth", [0, 300])
def test_blocks_unseen_urls_under_blocked_template_at_any_depth(spark, depth):
    base_url = "https://site.test" + "/deep" * depth
    pages = product(("ads", "news"), range(39))
    training_rows = [
        (f"{base_url}/{segment}/{'x' * n}", segment == "ads") for segment, n in pages
    ]
    templates = learn_templates(
        create_local_df(spark, training_rows, "url string, bad boolean")
    )
    verdict_by_path = {
        "/ads/fresh": "block",
        "/ads/fresh/er": "block",
        "/news/fresh": "allow",
        "/": "allow",
    }
    urls_df = create_local_df(
        spark, [(base_url + path,) for path in verdict_by_path], "url string"
    )
    expected = [(base_url + path, verdict) for path, verdict in verdict_by_path.items()]
    assert_rows(classify_urls(urls_df, templates).select("url", "verdict"), expected)


def test_purity_matches_brute_force(spark, lost_executors):
    rng = random.Random(12)
    common_segments = ["ads", "ads", "news", "news", "img", "", "17", "2024"]

    def random_url() -> str:
        rare_segments = (
            "".join(rng.choices("xyz", k=5)) for _ in range(rng.randrange(5))
        )
        base_url = rng.choice(
            ["http://a.test", "http://b.test/v/1"] * 30 + ["http://c.test"]
        )
        return "/".join(
            [
                base_url,
                *(rng.choice([*common_segments, segment]) for segment in rare_segments),
            ]
        )

    def random_label(url: str) -> bool | None:
        return rng.choice([None, rng.random() < (0.9 if "ads" in url else 0.1)])

    training_urls = [random_url() for _ in range(1500)]
    training_rows = [(url, random_label(url)) for url in training_urls]
    urls = [*training_urls[:100], *(random_url() for _ in range(200))]
    urls += ["http://b.test/v/w/ads", "http://b.test/u"]
    templates = learn_templates(
        create_local_df(spark, training_rows, "url string, bad boolean")
    )
    classified_df = classify_urls(
        create_local_df(spark, [(url,) for url in urls], "url string"), templates
    )
    expected = [(url, brute_force.url_purity(training_rows, url)) for url in urls]
    assert_rows(classified_df.select("url", "purity"), expected)
