from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm.main_text import fit_main_text, main_text


def _words(count: int) -> str:
    return " ".join("".join(random.choices("aeinorst", k=random.randint(2, 8))) for _ in range(count)).capitalize() + "."


def _page(named: bool) -> tuple[str, str]:
    """A made-up page and its article; without `named`, nothing in the markup tells the parts apart."""
    body = [_words(random.randint(25, 90)) for _ in range(random.randint(3, 8))]
    links = "".join(f'<li><a href="/{i}">{_words(1)}</a></li>' for i in range(8))
    article = f"<h1>{body[0]}</h1>" + "".join(f"<p>{p} &amp; <b>more</b>\n  text" for p in body[1:])
    text = "\n".join([body[0], *(f"{p} & more text" for p in body[1:])])
    if not named:
        return f"<html><body><div><ul>{links}</ul></div><div>{article}</div></body></html>", text
    around = f'<div class="cookie-notice">{_words(12)}</div><aside><p>{_words(15)}</p></aside><form><p>{_words(5)}</p></form><script>var a="<p>no</p>"</script>'
    return f'<html><head><title>x</title></head><body><nav><ul>{links}</ul></nav>{around}<article>{article}<section id="comments"><p>{_words(30)}</p></section></article><footer>&copy; {_words(6)}</footer></body></html>', text


def test_articles_come_out_with_and_without_telling_markup(corpus, spark):
    random.seed(8)
    pages = [_page(named=True) for _ in range(60)]
    model = fit_main_text(spark.createDataFrame([(html,) for html, _ in pages], "html string"))
    held_out = [_page(named=True) for _ in range(20)] + [_page(named=False) for _ in range(20)]
    rows = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(held_out)], "i int, html string")
    got = dict(rows.select("i", main_text(F.col("html"), model)).collect())
    right = [got[i] == text for i, (_, text) in enumerate(held_out)]
    assert all(right[:20]) and sum(right[20:]) >= 18


def test_odd_pages(corpus, spark):
    rows = [(0, None), (1, ""), (2, "no markup at all"), (3, "<article><p>a&nbsp;b</p>" + "<p>x</p>" * 5000), (4, "<p>cut <b")]
    pages = spark.createDataFrame(rows, "i int, html string")
    got = dict(pages.select("i", main_text(F.col("html"), fit_main_text(pages))).collect())
    assert got[0] == got[1] == "" and got[3] == "a b" + "\nx" * 5000
    assert fit_main_text(pages.where("i < 0")).trees == []


def test_formulas_stay_in_their_sentence(corpus, spark):
    formula = '<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding="application/x-tex">x=2</annotation></semantics></math>'
    pages = spark.createDataFrame([(f"<article><p>so {formula} holds</p></article>",)], "html string")
    assert pages.select(main_text(F.col("html"), fit_main_text(pages))).first()[0] == "so x=2 holds"


def test_names_that_mention_the_article_may_stand_around_it(corpus, spark):
    around = ['<div class="article-comments"><p>so true</p></div>', '<div id="comments"><article class="comment"><p>no way</p></article></div>', '<div class="main-navigation"><p>home</p></div>']
    pages = spark.createDataFrame([(f'<article><header class="article-header"><h1>Title</h1></header><p>text</p></article>{part}',) for part in around], "html string")
    assert [r[0] for r in pages.select(main_text(F.col("html"), fit_main_text(pages.limit(0)))).collect()] == ["Title\ntext"] * 3
