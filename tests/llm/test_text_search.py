"""Token counts, benchmark leaks and page texts against plain versions."""

import os
import random

import numpy as np
import pyarrow as pa
from corpora import SCHEMA, frame, odd_rows, words
from tokenizers import Tokenizer, models, pre_tokenizers

from starloom.llm import benchmark_leaks, page_text, token_counts
from starloom.llm.page_samples import MAIN, sample_pages


def test_token_counts_equal_the_tokenizers(spark):
    pieces = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ties = [(p, -1.0) for p in ("▁", "a", "b", "ab", "ba", "▁a", "aba", "bab")]  # equal scores everywhere
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(["a", "b", " ", "é😀", "▁", "\n", "the ", "ing"], k=30)), None, 0, "") for i in range(300)] + odd_rows()
    for vocabulary in (pieces, ties):
        tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
        wanted = sorted((i, len(tokenizer.encode(t or "").ids)) for i, t, *_ in rows)
        assert sorted(map(tuple, token_counts.count_tokens(frame(spark, rows), vocabulary).collect())) == wanted


def plain_distance(pattern, text):
    """Least edit distance of `pattern` to any part of `text`, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_distance_equals_the_whole_matrix():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        assert benchmark_leaks.least_distance(benchmark_leaks.make_item(0, pattern), text)[0] == plain_distance(pattern, text)


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(3)
    items = {i: " ".join(words(rng, 30)) for i in range(20)}
    rows, wanted = [], set()
    for i in range(200):
        text = words(rng, 80)
        if i % 4 == 0:
            item = list(items[i % 20])
            budget = len(item) // benchmark_leaks.EDIT_SHARE
            for at in rng.sample(range(len(item)), budget if i % 8 else 3 * budget):
                item[at] = "z"
            text[40:40] = ["".join(item).upper() if i % 3 else "".join(item)]
            if i % 8:
                wanted.add((i, i % 20))
        rows.append((i, " ".join(text), None, 0, ""))
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "!?"), (0, items[0])], "item_id long, text string")
    found = benchmark_leaks.find_leaks(frame(spark, rows + odd_rows()), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(wanted)
    assert benchmark_leaks.find_leaks(frame(spark, rows), benchmark.limit(0)).count() == 0
    assert benchmark_leaks.find_leaks(spark.createDataFrame([], SCHEMA), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Zebra"), (2, "zebra crossing"), (3, "What is a zebra?"), (4, "is it a zebra"), (5, "a b c d e"), (6, "a crossing of thirty letters")]
    texts = ["what is a ZEBRA crossing", "zebras", "a  b c, d e", "zebra", "Is it a zebra?", "a b c d", "a crossing of thirty letter", ""]
    wanted = [(0, 1), (0, 2), (0, 3), (2, 5), (3, 1), (4, 1), (4, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()) == wanted
    assert benchmark_leaks.find_leaks(docs, benchmark, benchmark_leaks.MIN_LENGTH).count() == 0


def test_page_texts_of_unseen_layouts(spark):
    pages = list(sample_pages(120, seed=77))
    wanted = {}
    for i, source in enumerate(pages):
        page = page_text.Page(source)
        wanted[i] = " ".join(" ".join(t.replace(MAIN, "") for _, _, t in page.runs if MAIN in t).split())
    rows = [(i, p.replace(MAIN, ""), "kept") for i, p in enumerate(pages)]
    rows += [(900, None, ""), (901, "", ""), (902, "<p", ""), (903, "<<div>></p></b><!--", None), (904, "<div>" * 3000, "")]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert len(found) == 125 and found[900] == found[901] == ""
    assert np.mean([found[i].split() == wanted[i].split() for i in wanted]) > 0.85


def test_page_text_rules():
    source = ("<nav><a href=/>menu</a></nav><article><h1>A &amp; B</h1><p>one\n  two <b>three</b>,<br>four<p>five"
              "<script>var x = '<p>no</p>'</script><style>p{}</style></article><footer>&copy; us</footer>")
    page = page_text.Page(source)
    inside = np.array([tag not in ("nav", "a", "footer") for tag in page.tags])
    assert page.text(inside) == "A & B one two three, four five"
    model = page_text.train()
    assert page.text(page_text.choose(page.parents, model.scores(page.features()))) == "A & B one two three, four five"
    assert pa.array([page.text(inside)]).null_count == 0


def test_page_goes_on_after_an_open_head_and_a_closed_svg():
    head = "<html><head><title>t</title><meta charset=utf-8><script>'<p>no</p>'</script>\n"
    for start in (head + "<body>", head, head + "</head><body>"):
        page = page_text.Page(start + '<article>one <svg class="icon"/>two <svg><text>no</text></svg>three</article>')
        assert page.text(np.ones(len(page.tags), bool)) == "one two three"
