"""Main text, archives, personal data, toxicity and benchmark leaks on small made-up rows."""

import base64
import hashlib
import random
import re
import time

import pytest

from tidewater.llm.decontamination import find_benchmark_items
from tidewater.llm.main_text import extract_main_text, main_text
from tidewater.llm.personal_data import find_identifiers, identifier_spans, mask_identifiers, plain_spans
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.llm.web_archive import describe_records, restore_records, write_archive

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<div class="page sidebar-left"><nav><ul><li><a href="/">Home</a></ul></nav>
<article><header><h1>A   title</h1></header><p>First, a sentence &amp; more.<p>Then<br>another one, with <b>bold</b> words.
<form>Sign up, please. Now.</form><section id="comments"><article class="comment">Nice text, really. I liked it, a lot.</article></section></article>
<aside>Also read this, and that.</aside></div><div class="ad">Buy now, today.</div><footer>&copy; us</footer>"""

LONG = "<p>Long text, with marks. It goes on, really, and on.</p>" * 6
LONG_TEXT = "\n".join(["Long text, with marks. It goes on, really, and on."] * 6)


def test_main_text_of_a_marked_up_page():
    assert main_text(PAGE) == "A title\nFirst, a sentence & more.\nThen another one, with bold words."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain  text, only", "plain text, only"), ("<script>x='</p>'</script>", ""), ("<p>5 < 6, &lt;b&gt;</p>", "5 < 6, <b>"),
    ("<div id=top><a href=x>Home</a></div><div class=content><h2>T</h2><p>Long text, with marks. It goes on, really.</p><p>End.</p></div><div>Imprint</div>",
     "T\nLong text, with marks. It goes on, really.\nEnd."),
    ("<div id=top><a href=x>Home</a></div><div><h1>Title</h1><div class=by>By me</div><p>A lead, in short.</p><div class=body>" + LONG + "</div></div><div>Imprint</div>",
     "Title\nBy me\nA lead, in short.\n" + LONG_TEXT),
    ("<div><h1>Title</h1><div class=body>" + LONG + "</div></div>", "Title\n" + LONG_TEXT),
    ("<div class=one>" + LONG + "</div><div class=two><h2>More</h2><p>One more section, with few words.</p></div><div class=menu><p>Our shop, and more.</p></div>",
     LONG_TEXT + "\nMore\nOne more section, with few words."),
])
def test_main_text_of_odd_pages(page, text):
    assert main_text(page) == text


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, PAGE, "old")], "page_id long, html string, text string")
    assert extract_main_text(pages).columns == ["page_id", "text"]
    assert extract_main_text(pages).first()["text"].startswith("A title\n")


def test_archive_restores_every_record(spark, scratch):
    rows = [(5, "http://a/ b", "same"), (2, None, "same"), (9, "u", None), (7, "u", ""), (None, "u", "same"), (11, "u", "é" * 1000)]
    folder = f"{scratch}/archive"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: tuple(r)[1:] for r in describe_records(spark, folder).collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        first = min(k for k, _, h in rows if k is not None and (h or "") == (html or ""))
        kind = ("response", None) if key == first else ("revisit", first)
        assert found[key] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = {r["page_id"]: bytes(r["record"]) for r in restore_records(spark, folder).collect()}
    assert len(records) == len(rows)
    for record in records.values():
        head, _, block = record.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert record.startswith(b"WARC/1.1\r\n") and len(block) == length + 4 and block.endswith(b"\r\n\r\n")


@pytest.mark.parametrize(("text", "found"), [
    ("a.b@c.example.org, x@y", [("email", "a.b@c.example.org", True)]),
    ("at 10.0.0.256 and 10.0.0.25", [("ip", "10.0.0.25", True)]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111", True)]),
    ("+1 (555) 010-9999.", [("phone", "+1 (555) 010-9999", True)]),
    ("joe (at) host [dot] org", [("email", "joe (at) host [dot] org", False)]),
    ("write to joe at host dot org now", [("email", "joe at host dot org", False)]),
    ("plus one five five five oh one two three four", [("phone", "plus one five five five oh one two three four", False)]),
    ("jоe＠host．com", [("email", "jоe＠host．com", False)]),
    ("Look at this dot there. One two three.", []), (None, []), ("", []), ("1" * 100_000, []), ("a" * 100_000, []),
])
def test_identifiers_at_their_source(text, found):  # all identifiers are made up
    assert [(kind, text[start:end], plain) for kind, start, end, plain in identifier_spans(text)] == found


def test_masks_leave_other_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.example now", "x"), (2, None, None)], "doc_id long, text string, spans string")
    assert [tuple(r) for r in mask_identifiers(docs).orderBy("doc_id").collect()] == [(1, "to <EMAIL> now", "x"), (2, None, None)]
    assert find_identifiers(docs.where("false")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    """Texts made up of random words; toxic ones hold an invented insult in varying forms."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 7)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = "zorkl" + rng.choice(["", "s", "ing", "ed"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, None, None), (1001, "", 0), (1002, "word " * 50_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.drop("text")
    model = fit_toxicity(docs, labels, usable=table["doc_id"] % 4 != 2)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model, output="score").collect()}
    held = [(scores[i], label) for i, _, label in rows[:600] if i % 4 == 2]
    assert all((score >= 0.3) == bool(label) for score, label in held)
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    none = fit_toxicity(docs, labels.where("toxic = 0"))
    assert all(r["toxicity"] < 0.01 for r in score_toxicity(docs, none).collect())


QUESTION = "Every day Tom picks 3 apples and 3 pears from trees that are 2.5 km away; how many fruits does he have after 4 weeks"


def test_benchmark_items_with_other_values(spark):
    texts = {
        1: "Intro words. " + QUESTION + "? Bye.", 2: QUESTION.upper(),
        3: "So now, every day Anna picks 7 apples and 7 pears from trees that are 9 km away; how many fruits does he have after 5 weeks",
        4: "So now, every day Anna picks 7 apples and 8 pears from trees that are 9 km away; how many fruits does he have after 5 weeks",
        5: "Every day Tom picks 3 apples, then nothing else of this is here at all, as it seems to me", 6: None, 7: "", 8: "is short text here",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, "this is short"), (3, None), (4, "1 2 3 4 5 6 7 8 9"), (5, "Is short text here")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, items).collect()}
    assert found - {(2, 1)} == {(1, 1), (3, 1), (8, 5)}
    assert find_benchmark_items(docs, items.where("false")).count() == 0
    assert find_benchmark_items(docs.where("false"), items).count() == 0


def leaks(spark, texts, items):
    """(document, item): coverage of all items found, both numbered from 0."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["coverage"] for r in find_benchmark_items(docs, benchmark).collect()}


def test_added_words_leave_the_other_windows(spark):
    first, second = "this morning the old baker Tom Reed sold many fresh loaves of bread to people from the", "village and later the same baker Tom Reed gave all of the money to his three sisters"
    found = leaks(spark, [f"{first} small {second}", f"{first} {second}"], [f"{first} {second}"])
    assert found[0, 0] > 0.7 and found[1, 0] == 1


def test_names_at_the_start_of_sentences(spark):
    found = leaks(spark, [
        "Anna has 5 apples. Anna buys 6 more. How many apples does Anna have?", "So Anna has 5 apples. Anna buys 6 more; how many apples does Anna have?",
        "Anna has 5 apples. Mary buys 6 more. How many apples does Tom have?", "She has 5 apples in the bag. He then buys 6 more at the shop on the corner. How many apples are there now?",
    ], ["Tom has 3 apples. Tom buys 4 more. How many apples does Tom have?", "He has 3 apples in the bag. He then buys 4 more at the shop on the corner. How many apples are there now?"])
    assert found.keys() == {(0, 0), (1, 0), (3, 1)} and found[0, 0] == 1


def test_exact_copies_of_items_with_few_words(spark):
    found = leaks(spark, ["Now: what is 12 * 7 + 5 - 3? Well.", "What is 12 * 7 + 5 - 4?", "So define entropy, please.", "1 2 3 4 5 6 7 8 9 10 11", None],
                  ["What is 12 * 7 + 5 - 3?", "Define entropy", "2 3 4 5 6 7 8 9 10 11", "", None])
    assert found == {(0, 0): 1, (2, 1): 1, (3, 2): 1}


@pytest.mark.parametrize("page", ['<p "' * 250_000, '<p a="' * 160_000 + ">", "<p a='>" * 150_000, "<div>" * 100_000 + "One, two."])
def test_broken_pages_take_linear_time(page):
    started = time.process_time()
    main_text(page)
    assert time.process_time() - started < 10


def test_parts_of_an_article_stay():
    inside = "<p title=it's>One, two.</p><svg a='b'/><p>Three, four.</p><div class=notice-period>Five, six.</div><div class=cookie-notice>No, no.</div>"
    assert main_text(f"<article>{inside}</article>") == "One, two.\nThree, four.\nFive, six."


def test_plain_identifiers_equal_the_patterns():
    """Random texts made up of the patterns' characters, and numbers with very many zeros."""
    rng = random.Random(8)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, match):
        digits = [int(c) for c in match if c in "0123456789"]
        if kind == "ip":
            return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    texts = ["".join(rng.choices("0123456789.@+- ()ab%", [4] * 10 + [6, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=60)) for _ in range(20_000)]
    found = 0
    for text in [*texts, "1.2.3." + "0" * 5000 + "7", "0" * 5000 + ".0.0.256"]:
        want = {(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if holds(kind, m[0])}
        assert set(plain_spans(text)) == want
        found += len(want)
    assert found > 1000
