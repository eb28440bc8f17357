"""Text operators against brute force on small tables with odd rows, all made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from starboard.llm import (bpe, chat, language_id, packing, quality_rules, repeated_bytes,
                           repeated_lines, similar_texts, token_files, tokenizers)
from starboard.llm.tokenizers import encoding, read_ranks

SCHEMA = "doc_id long, text string"
ODD = [None, "", " ", "  a   b \n c\n\n  d", "x" * 3000, "don't  stop\t é 漢字 🙂\x00 y ", " lead", "tail ",
       "a\n b\n\n c \n \n d"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks("byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_whole_text_encoding_and_decodes_back(spark, ranks):
    rows = [*enumerate(ODD), (None, "a b"), (1, "a b"), (1, "a b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    encode = encoding(ranks).encode_ordinary
    expected = Counter((i, np.array(encode(t or ""), dtype="<u4").tobytes(), (t or "").encode())
                       for i, t in rows)
    for found in (bpe.encode_texts(spark, docs, ranks, decoded=True, batch_chars=5),
                  bpe.decode_ids(bpe.encode_texts(spark, docs, ranks), ranks)):
        assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found.collect()) == expected
    assert bpe.encode_texts(spark, docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("order", [[0, 1], [1, 0]])
def test_one_worker_keeps_vocabularies_apart(spark, order):
    names = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
    both = [read_ranks(names[k]) for k in order]
    text = "These words and \u00e9t\u00e9 have other ids in each vocabulary"

    def encode(rows):
        tokenizers._ENCODINGS.clear()
        for _ in rows:
            yield [encoding(ranks).encode_ordinary(text) for ranks in both]

    found = spark.sparkContext.parallelize([0], 1).mapPartitions(encode).first()
    expected = [tiktoken.Encoding("own", pat_str=tokenizers.SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={}).encode_ordinary(text) for ranks in both]
    assert found == expected and found[0] != found[1]


def repeated_by_brute_force(rows, length):
    places = defaultdict(list)
    for row, (_, text) in enumerate(rows):
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            places[data[start:start + length]].append((row, start))
    gone = [np.zeros(len((text or "").encode()), dtype=bool) for _, text in rows]
    for found in places.values():
        if len(found) > 1:
            for row, start in found:
                gone[row][start:start + length] = True
    return sorted(((i, np.frombuffer((t or "").encode(), np.uint8)[~g].tobytes())
                   for (i, t), g in zip(rows, gone)), key=str)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é"])
@pytest.mark.parametrize("large_group", [10 ** 6, 2])
def test_repeated_bytes_equal_brute_force(spark, alphabet, large_group):
    draw = random.Random(3)
    pool = ["".join(draw.choice(alphabet) for _ in range(draw.randint(5, 60))) for _ in range(12)]
    rows = [(i, "".join(draw.choice(pool) if draw.random() < .7 else draw.choice(alphabet)
                        for _ in range(draw.randint(0, 12)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "a" * 200), (3, rows[3][1]), (None, rows[5][1])]
    cut = repeated_bytes.remove_repeated_bytes(
        spark, spark.createDataFrame(rows, SCHEMA), 20, 10, large_group).collect()
    assert sorted(((r.doc_id, bytes(r.cut.kept)) for r in cut), key=str) == repeated_by_brute_force(rows, 20)


def test_repeated_bytes_of_texts_longer_than_a_stretch(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "STRETCH", 64)
    monkeypatch.setattr(repeated_bytes, "STRINGS", 7)
    draw = random.Random(5)
    passage = "".join(draw.choice("abcd é") for _ in range(150))
    rows = [(i, "".join(draw.choice("abcd é") for _ in range(30 * i)) + passage[i:] + "x" * i) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("cut", F.lit("own")).withColumn("spans", F.lit(1))
    cut = repeated_bytes.remove_repeated_bytes(spark, docs, 20, 10)
    assert cut.columns == ["doc_id", "text", "spans", "cut"]
    assert sorted(((r.doc_id, bytes(r.cut.kept)) for r in cut.collect()), key=str) == repeated_by_brute_force(rows, 20)


def test_columns_stay_when_repeated_bytes_go(spark):
    rows = [(1, "b" + "ab" * 300, 601, "x"), (2, "c" * 30, 30, None), (3, None, None, "y")]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_chars long, cut string")
    kept = repeated_bytes.without_repeated_bytes(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "", 0, "x"), (2, "c" * 30, 30, None), (3, None, 0, "y")]
    assert repeated_bytes.without_repeated_bytes(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_similar_texts_equal_brute_force(spark, block):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [[draw.choice(words) for _ in range(120)] for _ in range(6)]
    rows = [(100, None), (101, ""), (102, "one two"), (103, "one  two")]
    for number in range(60):
        text = list(texts[number % 6])
        for _ in range(draw.randint(0, 5)):
            text[draw.randrange(120)] = draw.choice(words)
        rows.append((number, " ".join(text)))
    grams = {i: {tuple((t or "").split()[k:k + 5]) for k in range(max(1, len((t or "").split()) - 4))}
             if (t or "").split() else set() for i, t in rows}
    links = {a: {b for b in grams if a != b and grams[a] and
                 len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])} for a in grams}
    roots = {a: min(links[a] | {a}) for a in links}
    for _ in grams:
        roots = {a: min(roots[b] for b in links[a] | {a}) for a in links}
    found = similar_texts.similar_texts(
        spark, spark.createDataFrame([*rows, (None, "one two")], SCHEMA), block=block).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {
        None: (None, 0)} | {a: (roots[a], len(links[a])) for a in grams}


def test_one_whole_text_stays_of_repeated_and_unnamed_rows(spark):
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(150)) for _ in range(4)]
    near = texts[0].rsplit(" ", 1)[0] + " end"
    rows = [(5, texts[0]), (5, texts[0]), (2, near), (5, texts[1]), (None, texts[2]), (None, texts[2]),
            (None, texts[3]), (7, texts[3]), (8, None)]
    kept = similar_texts.first_of_each_class(spark, spark.createDataFrame(rows, SCHEMA))
    found = repeated_bytes.without_repeated_bytes(spark, kept).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(2, near), (5, texts[1]), (None, texts[2]), (7, texts[3]), (8, None)])


def test_packing_equals_best_fit_decreasing_one_by_one():
    draw = random.Random(1)
    for _ in range(100):
        lengths = [draw.choice([draw.randint(1, 20), 5, 7]) for _ in range(draw.randint(0, 60))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            tightest = min((room for room in rooms if room >= length), default=None)
            if tightest is not None:
                rooms.remove(tightest)
            rooms.append((20 if tightest is None else tightest) - length)
        places = defaultdict(list)
        for length, _, n, sequence, offset in packing.plan_packing(Counter(lengths), 20):
            for k in range(n):
                places[sequence + k].append((offset, length))
        for placed in places.values():
            ends = np.cumsum([length for _, length in sorted(placed)])
            assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]]
        assert sorted(20 - sum(n for _, n in p) for p in places.values()) == sorted(rooms)


def test_packed_pieces_cover_each_document(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (50, "word " * 3000)], SCHEMA)
    pieces = packing.pack_documents(spark, docs, read_ranks("byte_bpe_50k.tiktoken")).collect()
    long = sorted((p.piece, p.start, p.length) for p in pieces if p.doc_id == 50)
    assert [p[2] for p in long[1:]] == [1024] * (len(long) - 1)
    assert all(a[1] + a[2] == b[1] for a, b in zip(long, long[1:]))
    assert {p.doc_id for p in pieces} == {*range(len(ODD)), 50}


def test_packed_sequences_hold_the_token_ids(spark):
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    rows = [*enumerate(ODD), (50, "word " * 3000)]
    pieces = packing.pack_documents(spark, spark.createDataFrame(rows, SCHEMA), ranks, 7).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        texts[p.doc_id] += np.frombuffer(p.ids, dtype="<u2").tolist()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(sequences[p.sequence_id])
        sequences[p.sequence_id] += np.frombuffer(p.ids, dtype="<u2").tolist()
    assert texts == {i: encoding(ranks).encode_ordinary(text or "") + [7] for i, text in rows}
    assert max(map(len, sequences.values())) == 1024


def test_large_and_missing_ids_stay_as_they_are(spark):
    docs = spark.createDataFrame([(9007199254740993, "a b"), (None, "c"), (9007199254740993, None)], SCHEMA)
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(spark, docs, ranks, 70_000).collect()
    assert Counter(p.doc_id for p in pieces) == {9007199254740993: 2, None: 1}
    assert all(np.frombuffer(p.ids, dtype="<u4")[-1] == 70_000 for p in pieces)
    assert packing.pack_documents(spark, docs.limit(0), ranks).count() == 0


def test_quality_statistics_and_filter(spark):
    rows = [(0, None), (1, "a b c d e f a b c d e"), (2, "x # y\nsame line\nsame line\n\n")]
    stats = {r.row.doc_id: r for r in quality_rules.text_stats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [stats[0].n_words, stats[1].n_repeat_words, stats[2].n_symbols, stats[2].n_dup_lines] == [0, 10, 1, 1]
    draw = random.Random(2)
    good = [(k, " ".join(draw.choice("abcdefgh") * draw.randint(3, 7) + str(draw.random())[2:5]
                         for _ in range(60))) for k in range(200)]
    bad = [(k, text.replace(" ", "### ")) for k, text in good[:20]]
    docs = spark.createDataFrame(good + [(k + 1000, text) for k, text in bad], SCHEMA)
    kept = {r.doc_id for r in quality_rules.quality_filter(spark, docs).collect()}
    assert kept == set(range(200))
    assert quality_rules.quality_filter(spark, docs.limit(0)).count() == 0


def test_code_lengths_equal_those_of_byte_after_byte(monkeypatch):
    draw = random.Random(4)
    texts = {"xx": b"abracadabra, cadabra", "yy": "\u00e9t\u00e9 \u00e0 la plage abra".encode()}
    grams = {lang: Counter(text[i:i + n] for n in range(1, language_id.MAX_ORDER + 2)
                           for i in range(len(text) - n + 1)) for lang, text in texts.items()}
    trees = language_id.build_trees(pd.DataFrame(
        [(lang, gram, n) for lang in grams for gram, n in grams[lang].items()], columns=["lang", "gram", "n"]))

    def cost(seen, context, byte):
        after = [seen[context + bytes([x])] for x in range(256) if context + bytes([x]) in seen]
        total = sum(after) + len(after)
        if context + byte in seen:
            return np.log2(total / seen[context + byte])
        leave = np.log2(total / len(after)) if after else 0
        return leave + (cost(seen, context[1:], byte) if context else 8)

    data = [bytes(draw.choice(b"abrcd ,z\xc3\xa9") for _ in range(draw.randint(1, 40))) for _ in range(12)]
    expected = [[sum(cost(grams[lang], text[max(0, i - language_id.MAX_ORDER):i], text[i:i + 1])
                     for i in range(len(text))) for lang in trees.languages] for text in data]
    starts = np.cumsum([0, *map(len, data[:-1])])
    for block in (1, 7, 10_000):
        monkeypatch.setattr(language_id, "SCORED_BYTES", block)
        assert np.allclose(trees.code_lengths(np.frombuffer(b"".join(data), np.uint8), starts), expected)


def test_language_replaces_columns_of_its_names(spark):
    docs = spark.createDataFrame([(1, "ab", "old", 7)], SCHEMA + ", lang_pred string, score int")
    assert [tuple(r) for r in language_id.predict(docs, None).collect()] == [(1, "ab", "und", 0.0, 0.0)]


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    trees = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.predict(docs.where(language_id.held_out()), trees)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_id.predict(spark.createDataFrame([(0, None), (1, "12 !"), (2, "")], SCHEMA), trees)
    assert {r.lang_pred for r in odd.collect()} == {"und"}


@pytest.mark.parametrize("foreign", ["de", "en"])
def test_texts_in_no_labelled_language_go(spark, data_root, foreign):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.where(F.length("text") > 200).withColumn("own", F.col("lang") != foreign)
    labelled = F.col("own") & ~language_id.held_out()
    kept = language_id.known_language_filter(docs.withColumn("lang", F.when(labelled, F.col("lang"))))
    total, left = ({r.own: r["count"] for r in x.groupBy("own").count().collect()} for x in (docs, kept))
    assert left[True] > 0.98 * total[True]
    assert left.get(False, 0) < 0.02 * total[False]


def test_language_model_learns_from_every_labelled_text(spark):
    # Made-up texts, each with a letter that no other has.
    docs = spark.range(3000).selectExpr("id AS doc_id", "decode(unhex(hex(19968 + id)), 'UTF-16BE') AS text",
                                        "'zh' AS lang")
    grams = {bytes(r.gram) for r in language_id.count_grams(docs).collect()}
    assert {chr(19968 + k).encode() for k in range(3000)} <= grams
    # Besides the letters: their first and last bytes, alone and in pairs; a dead end and the empty string.
    assert len(language_id.train(docs).bits) == len(grams) + 2


def test_language_statistics_do_not_come_as_python_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "made-up text", "en")], "doc_id long, text string, lang string")
    usual = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        monkeypatch.setattr(type(docs), "collect", None)
        assert language_id.train(docs).languages == ["en"]
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", usual)


def test_earliest_line_stays(spark):
    line = "this line is in several documents"
    docs = spark.createDataFrame([(2, f"own\n{line}"), (1, f"{line}!\n{line}"), (3, None)], SCHEMA)
    found = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(spark, docs).collect()}
    assert {k: r.text for k, r in found.items()} == {1: f"{line}!", 2: "own", 3: None}
    assert [tuple(x) for x in found[2].removed] == [(4, len(line))]


def test_short_lines_go_with_a_repeated_passage_only(spark):
    passage = "See below.\nthis line is in several documents\nYes.\n\nOh no."
    chinese = "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed"
    docs = spark.createDataFrame([
        (1, passage), (2, f"a line of its own here\n{passage}\nand one more line of it"),
        (3, "some clean prose is in here\nYes.\nand some more of it there"),
        (4, f"{chinese}\nYes."), (5, f"Yes.\n{chinese}"), (6, "Yes.\nNo.\nYes.\nNo.\nYes.")], SCHEMA)
    found = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(spark, docs).collect()}
    assert found == {1: passage, 2: "a line of its own here\n\nand one more line of it",
                     3: "some clean prose is in here\nYes.\nand some more of it there",
                     4: f"{chinese}\nYes.", 5: "Yes.", 6: "Yes.\nNo.\nYes.\nNo.\nYes."}


@pytest.mark.parametrize("block", [1, 3, 100])
def test_token_counts_across_blocks(spark, tmp_path, block):
    expected = []
    for name, tokens in {"a": [5, 0, 0, 7, 7, 7, 7, 0], "b": [1, 2], "c": [0], "d": []}.items():
        np.array(tokens, dtype="<u2").tofile(f"{tmp_path}/{name}.bin")
        texts = " ".join(map(str, tokens)).split("0")
        expected += [(name, k, len(text.split())) for k, text in enumerate(texts)
                     if k < len(texts) - 1 or text.strip()]
    found = token_files.count_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
    assert sorted((r.path[-5], r.number, r.n_tokens) for r in found) == expected


def test_chat_windows_read_back(spark, ranks):
    # Made-up turns, one with the marks of chat templates.
    said = ["\\### Assistant: </turn> ok", None, "word " * 400, "<turn user>\n", "word " * 3000]
    turns = [(1, 0, "system", "be brief")] + [
        (1, k + 1, ["user", "assistant"][k % 2], said[k % 5]) for k in range(20)]
    windows = chat.format_windows(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks)
    found = chat.read_back(windows).first()
    targets = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found.loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()
    assert all(r.text.startswith("<turn system>\nbe brief</turn>") for r in windows.collect())


def test_history_gives_way_to_a_turn_that_fits_without_it():
    # Made-up turns with their token counts.
    turns = [("system", "s", 50), ("user", "a", 700), ("user", "b", 100), ("user", "c", 100), ("user", "d", 850)]
    windows = list(chat.window_rows(1, iter(turns), 1024, 256))
    assert [w[2] for w in windows] == ["sabc", "scd"]
