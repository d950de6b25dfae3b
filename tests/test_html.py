"""The page parser: browser repairs, selectors and the two text modes."""

from orderwatch.functions import html as H


def texts(doc, selector, mode=H.glued_text):
    return [mode(n) for n in H.select(H.parse(doc), H.compile_selector(selector))]


DETAIL = """
<div class="o-item-introduction"><h1>Acme Bank, N.A.</h1></div>
<div><p>Acme must pay $3 million in redress and a $1.5 million civil money penalty.</p></div>
<div>
  <h2>Action details</h2>
  <div class="m-related-metadata__item-container"><h3 class="h4">Forum</h3>
    <ul><li class="m-list__item"><span>Civil Action</span></li></ul></div>
  <div class="m-related-metadata__item-container"><h3 class="h4">Court</h3> Example District</div>
  <div class="m-related-metadata__item-container"><h3 class="h4">Docket number</h3><p>23-cv-1</p></div>
  <div class="m-related-metadata__item-container"><h3 class="h4">Initial filing date</h3>
    <time>MAR 1, 2023</time></div>
  <div class="m-related-metadata__item-container"><h3 class="h4">Status</h3>
    <div class="m-related-metadata__status"><div>Pending</div></div></div>
  <div class="m-related-metadata__item-container"><h3 class="h4">Products</h3>
    <span class="a-tag-topic__text">Deposits</span><span class="a-tag-topic__text">Loans</span></div>
</div>
"""

PRESS = """
<h3 class="title">Board announces action</h3>
<div class="col-xs-12 col-sm-8 col-md-8">
  <p>Acme will pay a penalty of <b>$750 thousand</b>.</p>
  <p>Additional enforcement actions can be searched for <a href="/search">here</a>.</p>
</div>
"""


def test_detail_page_fields():
    item = ".m-related-metadata__item-container"
    assert texts(DETAIL, "div.o-item-introduction h1") == ["Acme Bank, N.A."]
    assert texts(DETAIL, f"{item} .m-list__item span") == ["Civil Action"]
    assert [t[5:] for t in texts(DETAIL, f"{item}:nth-child(3)")] == ["Example District"]
    assert texts(DETAIL, f"{item}:nth-child(4) p") == ["23-cv-1"]
    assert texts(DETAIL, f"{item} time") == ["MAR 1, 2023"]
    assert texts(DETAIL, ".m-related-metadata__status div") == ["Pending"]
    assert texts(DETAIL, ".a-tag-topic__text") == ["Deposits", "Loans"]
    assert texts(DETAIL, "p:nth-child(1)")[0].startswith("Acme must pay $3 million")


def test_glued_and_rendered_text_differ():
    assert texts(PRESS, "div.col-xs-12.col-sm-8.col-md-8 p") == [
        "Acme will pay a penalty of$750 thousand.",
        "Additional enforcement actions can be searched forhere.",
    ]
    rendered = texts(PRESS, "div.col-xs-12.col-sm-8.col-md-8 p", H.rendered_text)
    assert rendered == [
        "Acme will pay a penalty of $750 thousand.",
        "Additional enforcement actions can be searched for here.",
    ]
    assert texts(PRESS, ".title", H.rendered_text) == ["Board announces action"]


def test_unclosed_paragraph_is_closed_by_the_next_block():
    doc = "<div><p>first<p>second</div><div><p>third<div>x</div></div>"
    assert texts(doc, "p") == ["first", "second", "third"]
    assert texts(doc, "p:nth-child(1)") == ["first", "third"]


def test_unclosed_list_item_is_closed_by_the_next():
    assert texts("<ul><li>a<li>b</ul>", "li") == ["a", "b"]


def test_script_style_and_comments_are_not_text():
    doc = '<p>keep<script>var s = "</p><p>no";</script><!-- hidden --><style>p{}</style> this</p>'
    assert texts(doc, "p") == ["keepthis"]


def test_entities_are_decoded_once():
    doc = "<p>&#36;5&nbsp;million &amp;amp; more</p>"
    assert texts(doc, "p", H.plain_text) == ["$5\xa0million &amp; more"]
    assert texts(doc, "p", H.rendered_text) == ["$5 million &amp; more"]


def test_stray_end_tags_are_ignored_and_stray_p_opens_one():
    doc = "<div></span>a</p>b</div>"
    root = H.parse(doc)
    div = H.select(root, H.compile_selector("div"))[0]
    assert [c.tag for c in div.elements()] == ["p"]
    assert H.glued_text(div) == "ab"


def test_first_match_scoping_and_attributes():
    doc = (
        '<article class="o-post-preview"><span class="datetime"><time datetime="2024-01-02T00:00:00">x</time>'
        '</span><h3 class="o-post-preview__title"><a href="/a/">A</a></h3></article>'
    )
    root = H.parse(doc)
    art = H.select(root, H.compile_selector("article.o-post-preview"))[0]
    span = H.select(art, H.compile_selector("span.datetime"), first=True)[0]
    assert H.select(span, H.compile_selector("time"))[0].attrs["datetime"] == "2024-01-02T00:00:00"


def test_hidden_elements_are_left_out_of_rendered_text():
    doc = '<p>shown <span style="display: none">gone</span>too<br>next</p>'
    assert texts(doc, "p", H.rendered_text) == ["shown too\nnext"]


def test_an_end_tag_closes_what_is_open_inside_its_element():
    for unclosed in ("<p>one", "<ul><li>one", "<h2>one"):
        doc = f'<div class="a">{unclosed}</div><div class="b">two</div>'
        assert texts(doc, ".a") == ["one"]
        assert texts(doc, ".b:nth-child(2)") == ["two"]
    assert texts("<h2>one</h3><b>two</b>", "h2") == ["one"]
    assert texts("<table><tr><td><p>one</td><td>two</td></tr></table>", "td") == ["one", "two"]


def test_each_br_ends_a_line_and_block_edges_only_lines_with_text():
    assert texts("<div>a<br><br>b</div>", "div", H.rendered_text) == ["a\n\nb"]
    assert texts("<article>a<br><p>b</p><p> </p><p>c</p></article>", "article", H.rendered_text) == ["a\nb\nc"]


def test_a_stray_angle_bracket_does_not_split_text():
    assert texts("<p>rate < 5 and > 3</p>", "p") == ["rate < 5 and > 3"]


def test_the_first_of_repeated_attributes_counts():
    assert texts('<p class="x" class="y">a</p>', ".x") == ["a"]
    assert texts('<p class="x" class="y">a</p>', ".y") == []


def test_deep_nesting_is_read():
    doc = '<h3 class="title">' + "<b>" * 5000 + "deep" + "</b>" * 5000 + "</h3>"
    assert texts(doc, ".title", H.rendered_text) == ["deep"]
