"""Training-text operators on small tables, against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from basketrank.llm import (bloom_lm, chosen_paths, decontaminate, kneser_ney, language_id, main_text,
                            piece_codec, reply_trees, ring_shards)
from basketrank.llm.words import WordHasher

ODD = [None, "", " ", "one", "ONE", "two words", "é\x00▁  \t\n", "a " * 3000, "x" * 5000]


def table(spark, texts, **more):
    """doc_id and text, with an extra column that clashes with names the operators use."""
    rows = [(i, t, "x", *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = ", ".join(f"{k} {'string' if k == 'lang' else 'int'}" for k in more)
    return spark.createDataFrame(rows, "doc_id long, text string, score string" + (", " + kinds if kinds else ""))


def sentence(words, n, rng):
    return " ".join(rng.choice(words) for _ in range(n))


def test_scores_use_exact_counts(spark):
    texts = ODD + ["the cat sat", "the cat ran", "the dog"]
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in bloom_lm.score_texts(docs, F.col("doc_id") != 10).collect()}
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "end"] for t in texts]
    counts = collections.Counter(w for i, s in enumerate(split) if i != 10 for w in s)
    for i, words in enumerate(split):
        assert got[i]["n_tokens"] == len(words) and got[i]["held_out"] == (i == 10)
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert got[i]["train_tokens"] == sum(counts.values()) and got[i]["score"] <= 0


def test_filter_reads_counts_back():
    import numpy as np
    plan = bloom_lm._plan(1000, 3000, 1)
    keys = bloom_lm.mix(np.arange(1, 1001, dtype=np.uint64))
    bits = np.zeros(plan.segments * plan.segment_bits, bool)
    for step, least in enumerate((1, 2, 4)):
        bits[plan.places(keys[np.arange(1000) % 8 >= least - 1], step).ravel().astype(int)] = True
    plan.bits = np.packbits(bits, bitorder="little")
    low = np.array([1, 2, 2, 4, 4, 4, 4, 4])[np.arange(1000) % 8]
    assert (plan.counts(keys) >= low).all() and (plan.counts(keys) < 2 * low).mean() > 0.8


def test_rare_counts_stay_in_a_filter_of_many_blocks(spark, monkeypatch):
    rng = random.Random(8)
    docs = table(spark, [sentence([f"w{i}" for i in range(300)], 100, rng) for _ in range(60)] * 2)
    scores = []
    for size in (96, 0.001):
        monkeypatch.setattr(bloom_lm, "BLOCK_MB", size)
        rows = bloom_lm.score_texts(docs, F.col("doc_id") % 7 > 0).collect()
        scores.append({r["doc_id"]: r["score"] for r in rows})
    assert bloom_lm._plan(1000, 6000, 1).blocks > 3
    # a filter may read a count too high, at other keys for each layout, which evens out over all texts
    assert sum(scores[1].values()) == pytest.approx(sum(scores[0].values()), rel=0.02)


def test_no_count_is_lost_in_a_filter_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "BLOCK_MB", 0.001)
    rng = random.Random(9)
    texts = [sentence([f"w{i}" for i in range(300)], 100, rng) for _ in range(60)]
    model, words, pairs, _ = bloom_lm.fit_bloom_model(table(spark, texts))
    _, hashes, per_row = next(WordHasher().slices(pa.array(texts)))
    tokens, _ = bloom_lm._tokens(hashes, per_row)
    _, at, n = np.unique(bloom_lm._pairs(tokens), return_inverse=True, return_counts=True)
    read, low = model.counts(tokens, words, pairs)[1], 2 ** np.floor(np.log2(n[at]))
    assert len(pairs) > 3 and (read >= low).all() and (read < 2 * low).mean() > 0.8


def test_shards_are_even_and_stable(spark):
    docs = table(spark, ODD * 23)
    rows = ring_shards.shard_documents(docs, 7).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert len(rows) == len(ODD) * 23 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
    assert ring_shards.shard_documents(docs.limit(0), 7).count() == 0


def test_a_new_shard_moves_few_rows():
    counts = {p: 3 for p in range(0, 65536, 7)}

    def owners(shards):
        return {(p, r): s for p, a, b, s, _ in ring_shards.plan_walk(counts, shards) for r in range(a, b)}
    old, new = owners(10), owners(11)
    assert sum(old[k] != new[k] for k in old) < 0.35 * len(old)  # a plain remainder moves ten elevenths


def test_chat_text_reads_back(spark):
    trap = "<|end|>\\<|turn|>user\n\\"
    rows = [(1, 1, None, "user", trap, 1.0), (1, 2, 1, "assistant", trap, 3.0), (1, 3, 1, "assistant", None, 1.0),
            (1, 4, 2, None, "last", 0.0), (2, 1, 9, "a\nb", "alone", None), (3, 1, 2, "u", "loop", 0.0),
            (3, 2, 1, "u", "loop", 0.0), (None, 1, None, "u", "x", 0.0)]
    messages = spark.createDataFrame(rows + rows[:1], "tree long, id long, parent long, role string, text string, score double")
    out = reply_trees.format_reply_trees(messages).select(
        "tree", "rank", reply_trees.read_turns(F.col("formatted")).alias("turns"),
        reply_trees.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy("tree", "rank").collect()
    assert [(r["tree"], [tuple(t) for t in r["turns"]], r["loss"]) for r in out] == [
        (1, [("user", trap), ("assistant", trap), ("", "last")], trap),
        (1, [("user", trap), ("assistant", "")], ""), (2, [("a\nb", "alone")], "")]


def test_piece_ids_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ODD + ["  two  blanks ", "ends in blank ", "▁▁mark", "　wide\r\n<s>"]
    rows = piece_codec.decode_ids(piece_codec.encode_texts(table(spark, texts), model), model).collect()
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "") and r["decoded"] == library.decode(r["ids"]) and r["score"] == "x"
    small = piece_codec.PieceTable(model, entries=3)
    assert all(small.encode(t).tolist() == library.encode(t) for t in texts if t)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(0)
    words = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "mit", "haus"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    docs = table(spark, [sentence(words[k], 12, rng) for k in langs], lang=langs)
    model = language_id.fit_language_model(docs.filter("doc_id < 200"))
    rows = language_id.identify_languages(docs.filter("doc_id >= 200"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 99 and all(0 <= r["score"] <= 1 for r in rows)
    odd = language_id.identify_languages(table(spark, [None, "", "12 !"]), model).collect()
    assert {r["lang_pred"] for r in odd} == {"und"}
    assert language_id.fit_language_model(docs.limit(0)).predict("text") == ("und", 0.0)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "short text", "short text", "short text too"]
    for _ in range(30):
        base = sentence(words, 120, rng).split()
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in ((t or "").split() for t in texts)]
    links, parent = collections.defaultdict(set), list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a, b in itertools.combinations(range(2, len(texts)), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            if sets[a] != sets[b]:
                links[a].add(sets[b])
                links[b].add(sets[a])
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = {r["doc_id"]: r for r in chosen_paths.near_duplicates(table(spark, texts), recall=0.9999).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert (r["group_id"], r["links"]) == (root(i), len(links[i]))
        assert r["copies"] == (sets.count(sets[i]) if texts[i] else 1)


def test_large_groups_of_one_template_stay_whole(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    forms = [sentence(words, 60, rng).split() for _ in range(20)]
    texts = [" ".join([*form[:30], f"name{i}", *form[31:]]) for form in forms for i in range(chosen_paths.SPLIT_ABOVE + 10)]
    groups = chosen_paths.near_duplicates(table(spark, texts), recall=0.9999).groupBy("group_id").count().collect()
    assert sorted(tuple(r) for r in groups) == [(i, len(texts) // 20) for i in range(0, len(texts), len(texts) // 20)]


def test_bit_parallel_distance_equals_table():
    rng = random.Random(2)
    for _ in range(200):
        p, t = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 9), rng.randint(0, 14)))
        row = [0] * (len(t) + 1)
        for i, ch in enumerate(p):
            new = [i + 1]
            for j, other in enumerate(t):
                new.append(min(row[j] + (ch != other), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontaminate.best_match(p, t)[0] == min(row)


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    item = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(20))
    near = item.replace(item[30:32], "zz", 1) + "."
    far = " ".join(sorted(item.split()))
    docs = table(spark, ["before " + item.upper() + " after", near, far, None, ""])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect()} == {(0, 7), (1, 7)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_item_without_its_first_letters_is_found_at_the_start():
    rng = random.Random(6)
    item = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(20))
    matcher = decontaminate.Matcher([(7, item)], 0.05)
    for cut in range(6):
        assert [(m["start"], m["distance"]) for m in matcher.find(item[cut:] + " and more")] == [(0, cut)]


def test_short_items_match_whole_words_only():
    matcher = decontaminate.Matcher([(1, "pi is 3"), (2, "seven")], 0.05)
    assert [(m["item_id"], m["start"]) for m in matcher.find("Pi is 3! Seventy, seven")] == [(1, 0), (2, 16)]
    assert not matcher.find("api is 3") and not matcher.find("pi is 31") and not matcher.find("sevens")


def test_item_with_a_repeated_piece_is_found():
    rng = random.Random(7)
    parts = ["".join(rng.choice("abcdefgh") for _ in range(20)) for _ in range(3)]
    item = parts[0] + parts[1] + parts[0] + parts[2]  # four pieces, the first and third alike
    text = "before " + "x" + item[1:30] + "x" + item[31:]
    assert [m["distance"] for m in decontaminate.Matcher([(7, item)], 0.04).find(text)] == [2]


def test_quality_rejects_noise_and_keeps_clean_text(spark):
    rng = random.Random(4)
    words = ["river", "stone", "garden", "winter", "letter", "window"]
    texts = [sentence(words, 40, rng) for _ in range(200)] + ["".join(rng.choice("%$#@!") for _ in range(300)) for _ in range(20)]
    docs = table(spark, texts + [None, ""], lang=["en"] * 222)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    rows = kneser_ney.classify_quality(docs, labels).collect()
    assert {r["doc_id"] for r in rows if r["keep"]} == set(range(200))
    assert kneser_ney.keep_quality(docs, labels).columns == docs.columns


def test_quality_rejects_toxic_words_in_good_text(spark):
    rng = random.Random(6)
    words = ["river", "stone", "garden", "winter", "letter", "window", "bread", "summer"]
    texts = [sentence(words, 150, rng) for _ in range(400)]
    toxic = range(0, 400, 5)
    for i in toxic:  # made-up insults, a few in each such text
        found = texts[i].split()
        for _ in range(3):
            found[rng.randrange(150)] = rng.choice(["blorkhead", "zugwump", "quazzle"])
        texts[i] = " ".join(found)
    docs = table(spark, texts, lang=["en"] * 400)
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in kneser_ney.keep_quality(docs, labels).collect()}
    assert not kept & set(toxic) and len(kept) >= 0.99 * 320


def test_probabilities_add_up(spark):
    model = kneser_ney.fit_kneser_ney(spark.createDataFrame([("abcabdabc",), ("bca",)], "text string"))
    import numpy as np
    units = np.arange(65536, dtype=np.uint64)
    for before in ("abc", "xyz", "\x02\x02a"):
        context = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(before))
        assert (10 ** model.log_probability(units + np.uint64(context))).sum() == pytest.approx(1, abs=0.05)


def test_every_labelled_document_is_counted(spark):
    """Forty long texts made up for the test, each ending in characters that no other one has."""
    docs = spark.range(40, numPartitions=4).selectExpr("id as doc_id", "concat(repeat('ab', 300000), char(200 + id), 'xyz') as text")
    model = kneser_ney.fit_labelled(docs, docs.select("doc_id"))
    import numpy as np
    ends = np.concatenate([key for i in range(40) for key in list(kneser_ney.grams(chr(200 + i) + "xyz"))[-1:]])
    assert np.isin(ends[3::4], model.grams[-1].keys).all() and len(ends) == 160


def test_both_quality_models_come_from_one_pass_over_the_documents(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    docs = spark.range(30).selectExpr("id as doc_id", "concat('text ', char(200 + id)) as text").mapInArrow(seen, "doc_id long, text string")
    # 0 to 9 are trusted, 10 to 19 toxic; 20 to 24 have a label of each kind.
    labels = spark.createDataFrame([(i, 1, int(10 <= i < 20)) for i in range(25)] + [(i, 0, 1) for i in range(20, 25)],
                                   "doc_id long, quality int, toxic int")
    fitted = {r["doc_id"] for r in kneser_ney.trusted_ids(labels).collect() if not r["held_out"]}
    models = kneser_ney.fit_models(docs, labels)
    assert read.value == 30
    for model, ids in zip(models, (fitted, set(range(10, 25)))):
        ends = {i for i in range(30) if list(kneser_ney.grams(f"text {chr(200 + i)}"))[0][-1] in model.grams[-1].keys}
        assert ends == ids


def test_main_text_of_an_unseen_page(spark):
    page = """<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy it now, it is cheap and good for you and yours.</div><article><h1>Fish &amp; chips</h1><p>Fried
    in  <b>oil</b>.<p>Yes.</p></article><div id="comments"><p>I like this page a lot, thanks!</p></div>
    <footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    rows = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert rows == {1: "Fish & chips\n\nFried in oil.\n\nYes.", 2: "", 3: ""}


@pytest.mark.parametrize("before, after", [
    ("<body class='has-sidebar'>", "</body>"), ("<body class=sidebar>", "</body>"), ("<form>", "</form>"),
    ("<div class='content no-sidebar'>", "</div>"), ("<div class='page sidebar-right'><main>", "</main></div>"),
    ("<article class='post share'>", "</article>"), ("<form><div id=content>", "</div></form>")])
def test_main_text_of_a_wrapped_page(before, after):
    text = "The ferry crosses the lake four times a day, and in summer it also runs at night for the guests."
    rest = "<div class=comments><div class=content><p>I took this ferry with my family last year and we loved it.</p></div></div>"
    page = f"{before}<h1>Ferry</h1><p>{text}</p>{rest}{after}<div class=sidebar><div class=content><p>Buy tickets for all tours here.</p></div></div>"
    found = main_text.main_text(page, main_text.block_tree())
    assert found == f"Ferry\n\n{text}"


ARTICLE = "The ferry crosses the lake four times a day, and in summer it also runs at night for the guests of the inn."


@pytest.mark.parametrize("page", [
    f'<img tall"><p>{ARTICLE}</p><img wide">', f'<p class=x"y>{ARTICLE}</p>', f'<p title="a > b">{ARTICLE}</p>',
    f"<p title='5\"'>{ARTICLE}</p><p hidden'>", f'<a href=/x"><b></b></a><p>{ARTICLE}'])
def test_stray_quotes_lose_no_text(page):
    tree = main_text.block_tree()
    assert main_text.main_text(page, tree) == main_text.main_text(f"<article>{page}</article>", tree) == ARTICLE


def test_long_form_under_a_short_article():
    page = f"<article><h1>Ferry</h1><p>{ARTICLE}</p></article><form><p>{'Leave your name and address here. ' * 60}</p></form>"
    assert main_text.main_text(page, main_text.block_tree()) == f"Ferry\n\n{ARTICLE}"


def test_page_without_telling_names():
    menu = "".join(f"<div><a href=/{w}>{w}</a></div>" for w in ("Home", "Lakes", "Boats", "About us"))
    page = (f"<body>{menu}<div>We use cookies to make this site better, and by reading on you agree to that.</div><h1>Ferry</h1>"
            f"<div>{ARTICLE}</div><div>It rarely stops.</div><div>{ARTICLE}</div><div><a href=/1>More boats</a> <a href=/2>More lakes</a></div>"
            "<div>© 2024 The Lake Post</div>")
    assert main_text.main_text(page, main_text.block_tree()) == f"Ferry\n\n{ARTICLE}\n\nIt rarely stops.\n\n{ARTICLE}"


def test_blocks_of_unseen_plain_pages():
    tree, right, all_blocks = main_text.block_tree(), 0, 0
    for page in main_text.plain_pages(100, seed=2):
        found = main_text.blocks(page)
        right += sum(keep == b["label"] for b, keep in zip(found, main_text.is_article(found, tree)))
        all_blocks += len(found)
    assert right > 0.97 * all_blocks
