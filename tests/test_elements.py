"""Records from pages of unknown layout; the pages are made up for these tests."""

from rillet.operators import elements, html


def page(spark, *pages):
    return spark.createDataFrame([(i, html) for i, html in enumerate(pages)], "page_id long, html string")


def card(n: int) -> str:
    return f"<div class='c'><img src=i{n}.png alt='big red card'><a href='/s/{n}'>Sale {n}</a><span class=\"price now\">$ {n}.50</span></div>"


GRID = "<body><div id=all><h1>Shop $ 1</h1><div class='grid &amp; more' id=g>" + "".join(map(card, range(6))) + "</div></div></body>"
LIST = ("<div><ul class=homes>\n" + "".join(f"<li><p>Flat {i}<p>$ {i}00 &amp; up\t<b>now</b><br>" for i in range(3))
        + "<!-- $ 9 --></ul><script>if (a < b) { '</p>$ 1 $ 2' }</script></div>")


def test_least_markup_for_each_child_wins_and_the_first_of_equals(spark):
    part = "<div>" + "<i>$ 1</i>" * 6 + "</div>"
    wide = "<section>" + "<i>$ 1</i><i></i>" * 6 + "</section>"
    rows = elements.find_containers(page(spark, f"<div>{part}{part}</div>", f"<div>{part}{wide}</div>")).collect()
    assert [(r.page_id, r.tag, r.start, r.children) for r in rows] == [(0, "div", 5, 6), (1, "section", 5 + len(part), 12)]


def test_prices_count_only_inside_the_markup(spark):
    outside = "<div>$ 1 $ 2 $ 3<p>$ 4 $5 $  6 $ 7.</p></div>"
    assert elements.find_containers(page(spark, outside)).count() == 0
    assert elements.find_containers(page(spark, outside), least=5).first().tag == "div"


def test_records_of_a_grid_and_of_a_list(spark):
    rows = elements.extract_records(page(spark, GRID)).orderBy("record_index", "position").collect()
    assert [tuple(r)[1:] for r in rows if r.record_index == 2] == [
        (2, 0, "big_red_card", "i2.png"), (2, 1, "links", "/s/2"), (2, 2, "text", "Sale 2"), (2, 3, "price", "$ 2.50")]
    rows = elements.extract_records(page(spark, LIST), least=4).orderBy("record_index", "position").collect()
    assert [tuple(r)[1:] for r in rows if r.record_index == 1] == [
        (1, 0, "text", "Flat 1"), (1, 1, "text_1", "$ 100 & up"), (1, 2, "text_2", "now")]


def test_labels_stay_unique_by_one_counter():
    record = elements.parse("<div><i class=a>1</i><i class=a>2</i><i class=b>3</i><i class=b>4</i><i class=a_3>5</i><i class=a>6</i></div>").children[0]
    assert list(elements.entries(record)) == [("a", "1"), ("a_1", "2"), ("b", "3"), ("b_2", "4"), ("a_3", "5"), ("a_4", "6")]


def test_open_paragraphs_and_list_items_end_beside_the_next():
    root = elements.parse("<ul><li>a<p>b<p>c<b>d<li>e<ul><li>f</ul>g</ul>h")
    outer = root.children[0]
    assert [child.tag for child in outer.children] == ["li", "li"] and root.children[1] == "h"
    first, second = outer.children
    assert [c if isinstance(c, str) else c.tag for c in first.children] == ["a", "p", "p"]
    assert [c if isinstance(c, str) else c.tag for c in second.children] == ["e", "ul", "g"]
    assert first.end == second.start


def test_selected_elements_can_be_void_or_open(spark):
    html = "<div><meta itemprop=x content=1><p itemprop=x>one<p itemprop=x> two </div><p itemprop=y>three"
    rows = elements.select_by_attribute(page(spark, html), "itemprop", ["x"]).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, "x", ""), (1, "x", "one"), (2, "x", "two")]


def test_rows_are_handed_on_before_all_are_made():
    made = []
    rows = ((made.append(n), n, "x" * 1_000) for n in range(100_000))
    first = next(elements.blocks(rows))
    assert len(first) == len(made) == 4_000_000 // 1_000
    assert [len(block) for block in elements.blocks((n,) for n in range(12_000))] == [5_000, 5_000, 2_000]


def test_page_with_more_rows_than_a_block(spark):
    links = "".join(f"<a href=/{n}>" for n in range(12_000))
    pages = spark.createDataFrame([(7, "http://a.example/", links), (8, None, "<a href=x>"), (9, "", None)], "page_id long, url string, html string")
    rows = html.page_links(pages).collect()
    assert [(r.page_id, r.link) for r in rows] == [(7, f"http://a.example/{n}") for n in range(12_000)] + [(8, "x")]
