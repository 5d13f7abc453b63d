"""Main text of pages whose article is known. All pages are made up."""

import random

import pytest

from martline.llm.page_text import Tree, content, extract_text, induce, matching

SCHEMA = "page_id long, url string, html string, text string, slots int"


def page(rng, number, layout):
    words = ["river", "stone", "Käse &amp; Brot", "winter", "market", "a &lt; b", "road"]
    say = lambda n: " ".join(rng.choices(words, k=n))
    blocks = [say(4), *[say(rng.choice([1, 12, 40])) for _ in range(rng.choice([1, 3, 9]))], "See you soon."]
    body = f"<h1>{blocks[0]}</h1><p><b>{blocks[1]}<br>" + "".join(f"<p>{b}</p>\n" for b in blocks[2:])
    menu = "".join(f"<li><a href='/{w}'>{w}</a>" for w in rng.choices(words, k=3))
    start = f"<html><head><title>{say(3)}</title><script>x='<p>no</p>'</script></head><body><nav><ul>{menu}</ul></nav>"
    if layout == "article":
        html = f"{start}<div class='ad'>{say(5)}</div><article>{body}</article><footer>&copy; {say(2)}</footer></body></html>"
    elif layout == "divs":
        html = (f"{start}<div id=top><p>Our shop since 1900</p></div><div class='page'><div class='text'>\n {body}</div>"
                f"<div class='comments'><p>{say(6)}</p></div></div><div><p>Call us any time</p></div>")
    else:
        html = f"{start}<main><form><p>{say(2)}</p></form>{body}<aside>{say(3)}</aside>"
    text = "\n".join(b.replace("&amp;", "&").replace("&lt;", "<") for b in blocks)
    return (number, f"https://{layout}.example.org/{number}", html, "x", 1), text


def test_articles_are_found_whole(spark):
    rng = random.Random(3)
    made = [page(rng, i, rng.choice(["article", "divs", "main"])) for i in range(150)]
    odd = [(900, None, None, "x", 1), (900, "", "", "x", 1), (None, "no host", "just  text", "x", 1), (901, "http://q.example", "<p>" * 300 + "deep", "x", 1)]
    pages = spark.createDataFrame([row for row, _ in made] + [made[0][0]] * 3 + odd, SCHEMA)
    rows = extract_text(pages).collect()
    assert len(rows) == 157
    found = {r.page_id: r.text for r in rows if r.page_id != 900}
    assert {i: found[i] for i in range(150)} == {row[0]: text for row, text in made}
    assert all(r.n_chars == len(r.text) for r in rows) and [r.text for r in rows if r.page_id == 900] == ["", ""]
    assert (found[None], found[901]) == ("just text", "deep")
    assert extract_text(pages.limit(0)).count() == 0


def test_tree_matching_keeps_order():
    a = Tree("<div><p>1</p><ul><li>x</ul></div><p>2</p>").root.children
    b = Tree("<p>0</p><div><ul><li>y<li>z</ul></div><p>2</p><div></div>").root.children
    assert matching(a, b) == (4, [(0, 1), (1, 2)])


@pytest.mark.parametrize("n", [4, 100, 1000])
def test_long_lists_match_as_well_as_short_ones(n):
    divs = ["<div>x</div>"] * n
    a = Tree("".join([*divs, "<section>y</section>", *divs])).root.children
    b = Tree("".join(["<section>y</section>", *divs, *divs])).root.children
    # Pairing the sections would leave the first divs without a partner.
    assert matching(a, b) == (2 * n, [(i + (i >= n), i + 1) for i in range(2 * n)])


def test_constant_elements_are_no_slots():
    pages = [f"<div class=a><p>same</div><div class=b><p>text {i}</div>" for i in range(3)]
    assert induce(pages) == ["body/div.b"]
    assert content(pages[1], ["body/div.b"]) == "text 1"
    assert content("<section>other layout</section>", ["body/div.b"]) == "other layout"


def test_very_deep_and_very_wide_pages():
    deep = "<div>" * 20_000 + "inside"
    wide = "<table>" + "".join(f"<tr><td>{i}<td>x" for i in range(5_000)) + "</table>"
    assert induce([deep, deep + " more"]) and content(deep, []) == "inside"
    assert induce([wide, wide.replace("x", "y")]) and content(wide, []).count("x") == 5_000


def test_articles_with_their_own_id_or_layout_are_found(spark):
    pages = [(i, "http://h.example/", f"<div class=hero><h1>Title {i}</h1></div><article id=post-{i} class='post-{i} entry'>"
              f"<p>Story {i}</article><p>Call us</p>", "x", 1) for i in range(60)]
    pages += [(60, "http://h.example/", "<div class=hero><h1>Title 60</h1></div><section class=gallery><p>Pictures</section>", "x", 1)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert found == {i: f"Title {i}\nStory {i}" for i in range(60)} | {60: "Title 60\nPictures"}
    assert induce([html for _, _, html, *_ in pages[:60]]) == ["body/article.post-.entry", "body/div.hero"]


@pytest.mark.parametrize("start, end", [
    ("<div class='layout has-sidebar'>", "</div>"), ("<form>", "</form>"), ("<head><meta charset=utf-8><title>x</title>", ""),
    ("<form><article>", "</article></form>"),
])
def test_layouts_around_the_whole_page_are_read(start, end):
    pages = [f"{start}<div class=article-header><h1>Title {i}</h1></div><p>A long story about {i}</p>"
             f"<div class=sidebar><p>More {i}</div>{end}" for i in range(3)]
    slots = induce(pages)
    assert [content(p, slots) for p in pages] == [f"Title {i}\nA long story about {i}" for i in range(3)]


def test_long_comments_stay_out():
    comments = "<div class=comments>" + "<article class=comment><p>I think so too</article>" * 9 + "</div>"
    assert content(f"<article><p>Short story</article>{comments}", []) == "Short story"


def test_headings_formulas_and_constant_titles_stay():
    pages = [f"<p>Imprint</p><article><header><h1>Daily report</h1></header><h2 class='section-header'>Part {i}</h2>"
             f"<p>So <math><mi>x</mi><mo>=</mo><mn>{i}</mn><annotation>TeX</annotation></math> holds</p></article><p>Call us</p>"
             for i in range(4)]
    want = [f"Daily report\nPart {i}\nSo x={i} holds" for i in range(4)]
    slots = induce(pages)
    assert [content(p, slots) for p in pages] == want
    # A page that is alone on its host.
    assert content(pages[2], induce(pages[2:3])) == content(pages[2], []) == want[2]
