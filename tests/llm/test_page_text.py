"""Main texts of web pages that are made up for these tests."""

import pytest

from rillet.llm import html_text

TEXT = "A sentence of the article. " * 12


@pytest.mark.parametrize("name", ["ad", "advert", "sidebar", "notice", "cookie-banner", "comment-section", "newsletter_box"])
@pytest.mark.parametrize("sentences", [1, 11])
def test_furniture_stays_out_whatever_its_length(name, sentences):
    extra = f"<div class='{name}'><p>{'Buy or agree to this now. ' * sentences}</p></div>"
    for page in (f"<article><p>{TEXT}</p>{extra}<p>End.</p></article>", f"<body><div><p>{TEXT}</p><p>End.</p></div>{extra}</body>"):
        assert html_text.main_text(page) == f"{TEXT.strip()}\nEnd."


def test_adverts_stay_out_when_longer_than_the_article():
    assert html_text.main_text(f"<article><p>Short news.</p><div class=ad>{TEXT * 9}</div></article>") == "Short news."


def test_short_main_text_in_an_element_named_like_furniture():
    assert html_text.main_text("<nav><a href=x>Home</a></nav><div class='content banner'><p>All is well.</p></div>") == "All is well."


def test_drawings_and_formulas():
    page = f"<p>{TEXT}<svg width=1 /> goes on</p><svg><text>label</text></svg><p>Then <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>"
    assert html_text.main_text(page) == f"{TEXT.strip()} goes on\nThen x=1."


def test_links_around_a_marked_article_are_trimmed():
    links = "<p><a href=x>Previous</a></p><p><a href=y>Next</a></p>"
    assert html_text.main_text(f"<main>{links}<p>{TEXT}</p>{links}<p>End.</p>{links}</main>") == f"{TEXT.strip()}\nPrevious\nNext\nEnd."


def test_null_long_and_repeated_pages_and_an_empty_table(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "<p>One.</p>" * 50_000, "c"), (3, "<p>One.</p>" * 50_000, "c")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = sorted((r.page_id, r.text) for r in html_text.extract_text(pages).collect())
    long = "\n".join(["One."] * 50_000)
    assert got == [(1, ""), (2, ""), (3, long), (3, long)]
    assert html_text.extract_text(pages.limit(0)).collect() == []
