"""Page text and tool calls over small made-up rows."""

import json
import random
import time

from supply_metrics.llm.html_tree import page_blocks
from supply_metrics.llm.html_wrappers import Part, aligned, extract_text, infer_wrappers, main_text, shared_names
from supply_metrics.llm.tool_calls import call_depths, link_tool_calls


def page(i):
    """A page without semantic elements: only other pages of its host tell template and text apart."""
    body = "".join(f"<p>Part {i}.{k} of the story.</p>" for k in range(i % 3 + 1))
    return f"<html><body><div><p>Welcome to our site</p></div><div><h2>Story {i}</h2>{body}</div><div><p>All rights reserved</p></div></body></html>"


def test_template_text_is_told_apart(spark):
    rows = [(i, f"https://www.Example.org/{i}", page(i), "x") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[4] == "Story 4\n\nPart 4.0 of the story.\n\nPart 4.1 of the story."


def test_elements_of_any_length_are_aligned_in_the_best_way():
    for repeats in (5, 2000):
        common, extra = ["h2", "p"] * repeats, ["ul", "table"] * 10
        parts = aligned([Part(n) for n in common], [Part(n) for n in extra + common])
        assert [(p.name, p.maybe) for p in parts] == [(n, True) for n in extra] + [(n, False) for n in common]


def test_shared_names_equal_a_table_of_all_pairs():
    random.seed(5)
    for _ in range(200):
        a, b = (random.choices("abcd", k=random.randint(0, 20)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in reversed(range(len(a))):
            for j in reversed(range(len(b))):
                table[i][j] = table[i + 1][j + 1] + 1 if a[i] == b[j] else max(table[i + 1][j], table[i][j + 1])
        shared = shared_names(a, b)
        assert [[shared(i, j) for j in range(len(b) + 1)] for i in range(len(a) + 1)] == table


def test_template_decides_on_marked_pages(spark):
    """Headlines before the article and recurring text inside it stay; so do bodies beside article cards, but not the cards."""
    html = ("<main><h1>Headline {0}</h1><article><h5>Read by thousands</h5><p>Body {0}.</p><p>More {0}.</p></article></main>",
            "<div class=content><h1>Headline {0}</h1><p>Body {0}.</p></div><article><h3>Card {0}</h3></article>")
    rows = [(10 * k + i, f"https://h{k}.example/{i}", html[k].format(i)) for k in range(2) for i in range(8)] + [
        (90 + k, f"https://alone{k}.example/", html[k].format(9)) for k in range(2)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "Headline 4\n\nRead by thousands\n\nBody 4.\n\nMore 4."
    assert got[14] == "Headline 4\n\nBody 4."
    assert got[90] == "Headline 9\n\nRead by thousands\n\nBody 9.\n\nMore 9." and got[91] == "Headline 9\n\nBody 9.\n\nCard 9"


def test_recurring_headings_stay_and_boxes_beside_the_article_go(spark):
    recipe = ("<nav>Menu</nav><h1>Dish {0}</h1><article><h2>Ingredients</h2><ul><li>{0} eggs<li>Salt</ul><h2>Method</h2><p>Beat {0} eggs for {0} minutes.</p>"
              "</article><div class='rail'><p>Also read: dish {1}</p></div><footer>Imprint</footer>")
    rows = [(i, f"https://recipes.example/{i}", recipe.format(i + 100, i + 101)) for i in range(6)] + [(9, "https://alone.example/", recipe.format(109, 110))]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        n = r.page_id + 100
        heading = f"Dish {n}\n\n" if r.page_id < 9 else ""  # a host of one page has no template to tell its heading by
        assert r.text == f"{heading}Ingredients\n\n{n} eggs\n\nSalt\n\nMethod\n\nBeat {n} eggs for {n} minutes."


def test_broken_pages_take_seconds(spark):
    pages = ["<div>x" * 100_000, "<a " * 350_000, "<script " * 100_000, '<a "' * 250_001, "</ " * 300_000, "<p>one<h2>two" * 20_000,
             "<article><p>Text</p>" + "</b>" * 100_000 + "<div>" * 100_000]
    rows = [(i + 10 * copy, "https://broken.example/", x + str(copy)) for i, x in enumerate(pages) for copy in range(4)]
    start = time.monotonic()
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)).collect()}
    assert time.monotonic() - start < 120
    assert got[0].startswith("x\n\nx") and got[1] == "" and got[6].startswith("Text")


def test_parts_of_a_single_page_are_its_own(spark):
    extra = {3: "<table><tr><td>Only here</td></tr></table>", 5: "<blockquote>Quoted once</blockquote>", 6: "<section><h3>Aside</h3><p>One more.</p></section>"}
    html = {i: page(i).replace("</h2>", f"</h2>{extra.get(i, '')}") for i in range(8)}
    rows = [(i + 10 * copy, f"http://h.example/{i}?{copy}", x) for i, x in html.items() for copy in range(4)]
    got = {r.page_id: r.text.split("\n\n") for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3][:2] == ["Story 3", "Only here"] and got[15][:2] == ["Story 5", "Quoted once"] and got[6][:3] == ["Story 6", "Aside", "One more."]
    assert not any("Welcome to our site" in x or "All rights reserved" in x for x in got.values())


def test_class_names_do_not_hide_the_article():
    kept = ('<div class="main-content with-sidebar"><p>Text</p></div>', '<div class="layout has-sidebar"><article><p>Text</p></article></div>',
            '<article class="post comments-open"><p>Text</p></article>', '<div class="layout sidebar"><article><p>Text</p></article></div>',
            '<form id="search"><div class="post-body"><p>Text</p></div></form>', '<div class="content related"><p>Text</p></div>',
            '<main><p>Text</p><div class="related"><article>Card</article></div><div class="cookie-notice">Accept</div></main>',
            '<article><p>Text</p></article><ul class="comment-list"><li><article>Nice</article></ul><div hidden><article>No</article></div>')
    for html in kept:
        assert main_text(page_blocks(html)) == "Text", html


def test_wrapper_has_optional_and_repeated_parts(spark):
    html = ["<article><h1>A</h1><p>x</p></article>", "<article><h1>B</h1><p>y</p><p>z</p><table><tr><td>1</td></tr></table></article>"]
    rows = [("h", x) for x in html]
    wrapper = json.loads(infer_wrappers(spark.createDataFrame(rows, "host string, html string")).first().wrapper)
    parts = {p[0]: (p[2], p[3]) for p in wrapper[4][0][4]}
    assert parts == {"h1": (0, 0), "p": (1, 0), "table": (0, 1)}


def test_article_without_furniture(spark):
    html = ("<!-- <p>no</p> --><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header><nav>Menu</nav>"
            "<div class=\"cookie-notice\">Accept</div><article><header><h1>Caf&eacute; &lt;1&gt;</h1></header><p>One<br>two\n  <b>th</b>ree<p>Four"
            "<aside>More</aside><form><input>Send</form><ul><li>a<li>b</ul><script>var t='</p>';</script><div class=share>Share</div></article>"
            "<section id=comments><article class=comment>Nice</article></section><footer>&copy;</footer>")
    rows = [(1, "http://a.example/", html), (2, None, html), (3, "http://a.example/", None), (4, "nonsense", ""), (5, "http://b.example/", "plain text <b")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == got[2].text == "Café <1>\n\nOne two three\n\nFour\n\na\n\nb"
    assert got[1].n_chars == len(got[1].text)
    assert (got[3].text, got[4].text, got[4].n_chars) == ("", "", 0) and got[5].text.startswith("plain text")
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def call(i, name, **arguments):
    return {"id": i, "name": name, "arguments": arguments}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    said = [(1, 0, "user", "hello"), (1, 1, "assistant", json.dumps({"tool_calls": [call("b", "add", y={"$result": "a"}, x=1), call("a", "add", x=2, y=3)]})),
            (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "5"})), (1, 3, "tool", json.dumps({"tool_call_id": "a", "content": "late"})),
            (1, 4, "tool", json.dumps({"tool_call_id": "zz", "content": "lost"})), (1, 5, "assistant", None), (1, 6, "assistant", "{broken"),
            (2, 0, "assistant", json.dumps({"tool_calls": [call("a", "add", x={"$result": "b"}, y=True), call("b", "fly", x={"$result": "a"}), call("c", "add", x={"$result": "q"}, y=1)]}))]
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = link_tool_calls(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), schemas).collect()
    surplus = [(r.conv_id, r.call_id, r.turn, r.result_turn, json.loads(r.message)["result"]) for r in rows if r.status == "surplus"]
    assert surplus == [(1, "a", None, 3, "late")] and len(rows) == 7
    got = {(r.conv_id, r.call_id): r for r in rows if r.status != "surplus"}
    assert {k: (r.status, r.depth) for k, r in got.items()} == {
        (1, "a"): ("linked", 0), (1, "b"): ("unanswered", 1), (1, "zz"): ("orphan", None),
        (2, "a"): ("circular", None), (2, "b"): ("circular", None), (2, "c"): ("unanswered", 0)}
    assert got[1, "a"].message == '{"arguments":{"x":2,"y":3},"id":"a","name":"add","result":"5"}'
    assert got[2, "a"].errors == ["y is not of type integer"] and got[2, "b"].errors == ["unknown tool"] and got[2, "c"].errors == ["unknown call q"]


def test_ids_that_start_anew_keep_every_call(spark):
    """Made-up turns, each with the ids c0 and c1; c1 uses the result of c0 in its message, c0 that of c0 before."""
    said = []
    for t in range(0, 9, 3):
        before = {"$result": "c0"} if t else 0
        said += [(1, t, "assistant", json.dumps({"tool_calls": [call("c0", "add", x=before), call("c1", "add", x={"$result": "c0"})]})),
                 (1, t + 1, "tool", json.dumps({"tool_call_id": "c0", "content": f"r{t}"})), (1, t + 2, "tool", json.dumps({"tool_call_id": "c1", "content": f"s{t}"}))]
    said += [(1, 9, "tool", json.dumps({"tool_call_id": "c1", "content": "again"})), (2, 0, "tool", json.dumps({"tool_call_id": "d", "content": "early"})),
             (2, 1, "assistant", json.dumps({"tool_calls": [call("d", "add", x=1), call("d", "add", x=2)]}))]
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = link_tool_calls(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), schemas).collect()
    got = sorted((r.conv_id, r.call_id, -1 if r.turn is None else r.turn, r.status, r.depth, r.result_turn, json.loads(r.message)["result"]) for r in rows)
    assert got == [(1, "c0", 0, "linked", 0, 1, "r0"), (1, "c0", 3, "linked", 1, 4, "r3"), (1, "c0", 6, "linked", 2, 7, "r6"),
                   (1, "c1", -1, "surplus", None, 9, "again"),
                   (1, "c1", 0, "linked", 1, 2, "s0"), (1, "c1", 3, "linked", 2, 5, "s3"), (1, "c1", 6, "linked", 3, 8, "s6"),
                   (2, "d", -1, "orphan", None, 0, "early"), (2, "d", 1, "unanswered", 0, None, None), (2, "d", 1, "unanswered", 0, None, None)]
    assert not any(r.errors for r in rows)


def test_bad_arguments_are_errors_and_long_chains_are_ordered(spark):
    """Made-up calls: half an emoji, deep nesting and a number beyond double precision; then a chain of 200 calls."""
    bad = ['{"x": "\\ud83d"}', '{"x": ' + "[" * 1500 + "]" * 1500 + "}", '{"x": 1e999}', "NaN"]
    said = [(1, i, "assistant", json.dumps({"tool_calls": [{"id": f"b{i}", "name": "add", "arguments": a}]})) for i, a in enumerate(bad)]
    said += [(2, i, "assistant", json.dumps({"tool_calls": [call(f"c{i}", "add", x={"$result": f"c{i - 1}"} if i else 0)]})) for i in range(200)]
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = link_tool_calls(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), schemas).collect()
    assert [(r.errors, json.loads(r.message)["arguments"]) for r in rows if r.conv_id == 1] == [(["arguments are not JSON"], None)] * 4
    assert sorted((r.turn, r.depth) for r in rows if r.conv_id == 2) == [(i, i) for i in range(200)]


def test_joins_order_calls_like_one_pass(spark):
    needs = [(c, (i,), (i - d,)) for c in range(3) for i in range(1, 8) for d in (1, 2) if i >= d] + [(1, (20,), (21,)), (1, (21,), (20,)), (1, (22,), (20,))]
    table = spark.createDataFrame(needs, "conv_id int, call struct<turn: long>, needs struct<turn: long>")
    one, many = (sorted(map(tuple, call_depths(table, most).collect())) for most in (1000, 1))
    assert one == many == [(c, (i,), i) for c in range(3) for i in range(1, 8)]
