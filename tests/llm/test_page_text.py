"""Page text where the markup is unusual.  All pages are made up."""

import time

import pytest

from larder.llm import content

MENU = "<nav><a href='/'>Home</a> <a href='/b'>Boats</a></nav>"
FOOT = "<footer>All rights kept. <a href='/c'>Contact us now</a></footer>"
PROSE = "The river runs past the old mill and on to the sea where boats lie in the harbour."


def page(inner, mark="article"):
    return f"<html><head><title>x</title></head><body>{MENU}<{mark}>{inner}</{mark}>{FOOT}</body></html>"


@pytest.fixture(scope="module")
def weights(spark):
    """Learned from pages whose articles hold paragraphs only."""
    plain = "<div class='ad'>Buy two now</div><ul><li>one</li></ul><table><tr><td>cell</td></tr></table>"
    rows = [(i, page(f"<h1>Mills {i}</h1><p>{PROSE}</p><p>{PROSE}</p>") .replace("<nav>", plain + "<nav>")) for i in range(30)]
    return content.tag_weights(spark.createDataFrame(rows, "page_id long, html string"))


@pytest.mark.parametrize("mark", ["article", "div"])
@pytest.mark.parametrize("inner, text", [
    (f"<p>{PROSE}</p><ul><li>Oak</li><li>Elm</li></ul><p>{PROSE}</p>", f"{PROSE} Oak Elm {PROSE}"),
    (f"<div>{PROSE}</div><div>{PROSE}</div><div>End.</div>", f"{PROSE} {PROSE} End."),
    (f"<p>{PROSE}</p><table><tr><th>Mill</th><td>Old</td></tr></table><p>{PROSE}</p>", f"{PROSE} Mill Old {PROSE}"),
])
def test_lists_tables_and_divs_belong_to_the_text(weights, mark, inner, text):
    assert content.main_text(page(inner, mark), weights) == text


@pytest.mark.parametrize("tag", ["<p title='it's'>", '<p title="a"b">', "<p title=it's>", "<p data-x = 'a>b' y>", "<p =>", "<p/>"])
def test_stray_quotes_end_with_their_tag(weights, tag):
    assert content.main_text(page(f"{tag}{PROSE}</p><p>{PROSE}</p>"), weights) == f"{PROSE} {PROSE}"


def test_elements_that_show_nothing(weights):
    inner = f"<script data-a='>'>if (a < b) {{ '</p>' }}</script ><p>{PROSE}</p><style>p {{}}</STYLE x><!-- <p>no</p> --><p>{PROSE}</p>"
    assert content.main_text(page(inner), weights) == f"{PROSE} {PROSE}"


@pytest.mark.parametrize("piece", ["<p ", "<script ", "<!", "</", "<p a='", '<a b="c" ', "<div>", "<li>", "<b>", "<", "<!--", "<p a=", "</p>", "<div class='ad'>"])
def test_time_grows_with_the_page(weights, piece):
    begin = time.process_time()
    content.main_text(page(f"<p>{PROSE}</p>") + piece * (1_000_000 // len(piece)), weights)
    assert time.process_time() - begin < 20


def test_empty_tables_and_repeated_pages(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    assert content.main_texts(spark.createDataFrame([], schema)).count() == 0
    got = content.main_texts(spark.createDataFrame([(1, "u", page(f"<p>{PROSE}</p>"), "", 0)] * 2 + [(None, None, None, None, None)], schema))
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == [(0, ""), (1, PROSE), (1, PROSE)]
