"""Pages that leave out tags, and visible text in formulas, drawings and selection lists."""

import pytest

from fleetledger.llm.html_text import page_text


@pytest.mark.parametrize("page, text", [
    ("<head><title>x</title><p>text", "text"),
    ("<head><title>x</title><meta name=a>plain", "plain"),
    ("<html><head><style>p {}</style></head><body><p>text", "text"),
    ("<table><td>a</td></table>", "a"),
    ("<table><td>a<tr><td>b<td>c</table>", "a\nb  c"),
    ("<table><tr><td>a</td></tr><td>b</td></table>", "a\nb"),
    ("<table><caption>t<colgroup><col><tr><td>a</table>", "t\na"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", "so x=2 holds"),
    ("<p>see <svg><title>no</title> no <g><text>one</text><text>two</text></g></svg>", "see one two"),
    ("<p>in <select><option>red<option selected>blue<option>green</select> ink", "in blue ink"),
    ("<p>in <select><option disabled>pick<option>red<option>blue</select> ink", "in red ink"),
    ("<p>before<dialog>asks</dialog>after", "before\n\nafter"),
    ("before<dialog open>asks</dialog>after", "before\nasks\nafter"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>one<td>two<td>three</table>", "both      c\none  two  three"),
    ("<table><tr><td rowspan=2>side<td>a<td>b<tr><td>c<td>d<tr><td>e<td>f</table>", "side  a  b\n      c  d\ne     f"),
    ("<table><tbody><tr><td rowspan=0>side<td>a<tr><td>b</tbody><tbody><tr><td>c<td>d</table>", "side  a\n      b\nc     d"),
    ("<table><tr><td colspan=x>a<td rowspan=''>b<tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<p><select multiple><option>red<option>blue</select>", "red blue"),
])
def test_visible_parts(page, text):
    assert page_text(page) == text


def test_wide_cells_keep_their_text_and_do_not_pad_others():
    long = "word " * 4000
    page = f"<table><tr><td>{long}<td>end" + "<tr><td>a<td>b" * 500 + "</table>"
    lines = page_text(page).split("\n")
    assert lines[0] == long + " end" and lines[1:] == ["a  b"] * 500


def test_many_columns_stay_in_proportion():
    page = "<table><tr>" + "".join(f"<td>{'x' * 50}{i}" for i in range(300)) + "<tr><td colspan=299>a<td>b" * 1000 + "</table>"
    text = page_text(page)
    assert all(f"{'x' * 50}{i}" in text for i in range(300)) and text.count("b") == 1000
    assert len(text) < 20 * len(page)
