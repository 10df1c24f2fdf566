"""Corpus operators on texts, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlens.llm import language_id, toxicity
from churnlens.llm.decontamination import contamination
from churnlens.llm.lm_scoring import _counted, cross_entropy_difference, ngrams
from churnlens.llm.packing import pack, write_buckets
from churnlens.llm.sharding import shard_by_bytes
from churnlens.llm.simhash import _links, fingerprint, near_copies
from churnlens.llm.token_files import read_token_files, write_token_files
from churnlens.llm.tokens import CachedEncoder

WORDS = [f"w{k}" for k in range(60)]
ODD = [None, "", "   ", "!?", "one", "Ünï çödé", "a\x0bb\u00a0c <|endoftext|> d", "x " * 5000]
DOCS = "doc_id long, text string, n_words string, shard string, component_id string"


def documents(spark, texts, first=0):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(first + k, t, "a", "b", "c") for k, t in enumerate(texts)], DOCS)


def prose(random, words):
    return " ".join(random.choice(WORDS, words))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_contamination_matches_every_window(spark):
    random = np.random.default_rng(1)
    items = [(k, prose(random, n)) for k, n in enumerate([30, 12, 10, 9, 4, 1])]
    items += [(1, items[1][1]), (None, prose(random, 11)), (7, None), (8, "...")]
    texts = [prose(random, 40) + " " + " ".join(items[k % 8][1].split()[:12] if items[k % 8][1] else [])
             for k in range(60)] + [items[0][1].upper(), items[0][1]] + ODD
    pattern = re.compile(r"[0-9a-z\x80-\U0010ffff]+")

    def split(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    passages = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            passages[tuple(words[k:k + size])].add(item)
    expected = {}
    for k, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for size in {len(p) for p in passages}:
            for at in range(len(words) - size + 1):
                if ids := passages.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= ids
        expected[k] = (len(words), len(hit), sorted(str(i) for i in found if i is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected


def test_contamination_of_empty_tables(spark):
    docs, none = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(docs, none).collect()] == [0]
    assert contamination(docs.limit(0), none).count() == 0


def test_near_copies_match_all_pairs(spark):
    random = np.random.default_rng(2)
    base = prose(random, 400).split()
    texts = [" ".join(base[:k] + ["edit"] + base[k:]) for k in range(0, 400, 8)]
    texts += [prose(random, 50) for _ in range(50)] + [" ".join(base)] * 5 + ODD
    prints = [fingerprint(t) % 2 ** 64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id)
           for r in near_copies(documents(spark, texts)).collect()}
    assert got == {k: (prints[k], group[k]) for k in range(len(texts))}
    assert near_copies(documents(spark, texts).limit(0)).count() == 0


def test_near_copy_search_broadcasts_no_table(spark, capsys):
    docs = documents(spark, ["one two three", "two three four", "one two three"])
    near_copies(docs).explain()
    _links(spark.createDataFrame([(0, 0), (1, 1)], "fingerprint long, rep long"), 2).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_whole_text_ids(name):
    from tokenizers import Tokenizer
    whole, cached = Tokenizer.from_file(tokenizer(name)), CachedEncoder(tokenizer(name), cache_size=50)
    random = np.random.default_rng(3)
    signs = [*"abzéİ ,.'!|-#1\n\t", "  ", " I'll", "ß", "Σ", "\u0301", "\r\n", "\u00a0", "\u3000", "日本"]
    for text in ["".join(random.choice(signs, 30)) for _ in range(400)] + ODD:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == ids, repr(text)


def test_packed_pieces_rebuild_documents(spark, tmp_path):
    texts = [prose(np.random.default_rng(4), 300)] + ODD
    packed = pack(documents(spark, texts), tokenizer("word_bpe_49k.json"), longest=64)
    rows = packed.collect()
    encoder = CachedEncoder(tokenizer("word_bpe_49k.json"))
    for k, text in enumerate(texts):
        pieces = sorted((r.start, r.length, r.ids) for r in rows if r.doc_id == k)
        assert b"".join(bytes(ids) for *_, ids in pieces) == encoder.encode(text)
        assert all(n <= 64 and n & n - 1 == 0 and len(ids) == 4 * n for _, n, ids in pieces)
    assert len({r.sequence_id for r in rows}) == len(rows)
    write_buckets(packed, str(tmp_path / "packed"))
    for bucket, length in spark.read.parquet(str(tmp_path / "packed")).select("bucket", "length").collect():
        assert length == 2 ** bucket


def test_token_files_round_trip(spark, tmp_path):
    random = np.random.default_rng(5)
    texts = [prose(random, int(n)) for n in random.integers(1, 200, 40)] + ODD
    path, encoder = tokenizer("byte_bpe_50k.json"), CachedEncoder(tokenizer("byte_bpe_50k.json"))
    files = write_token_files(documents(spark, texts), path, str(tmp_path / "t"), length=64, batch_rows=3)
    start = 0
    for row in read_token_files(files, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = encoder.encode(texts[row.doc_id])
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens
    assert sum(r.documents for r in files.collect()) == len(texts)
    none = write_token_files(documents(spark, texts).limit(0), path, str(tmp_path / "n"))
    assert read_token_files(none, str(tmp_path / "n")).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    random = np.random.default_rng(6)
    texts = [prose(random, int(n)) for n in random.integers(1, 300, 900)]
    texts += texts[:100] + [None, "", None] + [texts[5]] * 20
    rows = shard_by_bytes(documents(spark, texts), shards=6, groups_per_task=150).collect()
    loads, slots, homes = np.zeros(6), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(texts) and loads.max() - loads.min() < 0.001 * loads.mean()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    assert shard_by_bytes(documents(spark, []).limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up words.
    random = np.random.default_rng(7)
    toxic = [k % 3 == 0 for k in range(900)]
    texts = [prose(random, 60) + (" blarghead" + " zonkface" * (k % 2) if bad else "") for k, bad in enumerate(toxic)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(k, int(b)) for k, b in enumerate(toxic[:600])] + [(1, 0), (None, 1), (2, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.severity(model).alias("s")).collect()}
    assert all((got[k].toxic >= 0.5) == toxic[k] for k in range(600, 900))
    assert got[603].expected > got[606].expected > 0.5 > got[601].expected
    assert all(got[k].toxic < 0.5 for k in range(900, 900 + len(ODD)))
    untrained = toxicity.train(docs, labels.limit(0))
    assert untrained.at_least(texts[0])[0] < 0.5


def test_language_on_held_out_texts(spark):
    random = np.random.default_rng(8)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["ung", "sch", "ei"], "cc": ["çe", "aux", "é"]}
    rows = [(k, " ".join("".join(random.choice(parts[lang], 3)) for _ in range(40)), lang)
            for k in range(600) for lang in [list(parts)[k % 3]]]
    train, test = (spark.createDataFrame(r, "doc_id long, text string, lang string") for r in
                   (rows[:450] + [(0, None, "aa"), (0, "x", None), (0, "12", "dd")], rows[450:]))
    network = language_id.train(train)
    right = [r.l.lang == r.lang for r in test.select("lang", language_id.language(network).alias("l")).collect()]
    assert np.mean(right) > 0.97
    odd = documents(spark, ODD).select("text", language_id.language(network).alias("l")).collect()
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    assert language_id.train(train.limit(0)) is None


def test_windows_cover_the_whole_text():
    for size in (0, 1, 255, 256, 257, 509, 510, 5000):
        text = "".join(chr(97 + k * 7 % 26) for k in range(size))
        rows = language_id.windows(text)
        step = language_id.WINDOW - language_id.OVERLAP
        joined = b"".join(r.tobytes()[:step] for r in rows) + rows[-1].tobytes()[step:]
        assert joined.decode().rstrip() == text


def test_scores_favour_texts_like_the_target(spark):
    random = np.random.default_rng(9)
    plain = [prose(random, 50) for _ in range(40)]
    noisy = [re.sub(" ", " ### ", t) for t in plain]
    docs = documents(spark, plain + noisy + ODD)
    target = documents(spark, [prose(random, 50) for _ in range(40)] + [None])
    got = {r.doc_id: r for r in cross_entropy_difference(docs, target).collect()}
    assert max(got[k].difference for k in range(40)) < min(got[k].difference for k in range(40, 80))
    assert len(got) == 80 + len(ODD) and got[80].n_tokens == 1
    assert cross_entropy_difference(docs.limit(0), target.limit(0)).count() == 0


def test_scores_equal_models_counted_one_by_one(spark):
    random = np.random.default_rng(10)
    texts = [prose(random, int(n)) for n in random.integers(1, 80, 60)]
    texts += ["а е н 12 34", "т ч я 56 78", "日本語。", "a,b", None, "", texts[0]]
    targets = [prose(random, 30) for _ in range(9)] + ["т ч я 56 78", None]

    def split(text):
        return re.findall(r"[^\W\u0800-\uffff]+|[^\w\s]|[\u0800-\uffff]", text or "") + ["</s>"]

    vocabulary = {w for t in texts + targets for w in split(t)}
    expected = []
    for corpus in (targets, texts):
        words, pairs = Counter(), Counter()
        for tokens in map(split, corpus):
            words.update(tokens)
            pairs.update(zip(["</s>", *tokens], tokens))
        expected.append([np.mean([-np.log(
            (pairs[v, w] + 50 * (words[w] + 1) / (words.total() + len(vocabulary))) / (words[v] + 50))
            for v, w in zip(["</s>", *split(t)], split(t))]) for t in texts])
    got = {r.doc_id: r for r in cross_entropy_difference(documents(spark, texts), documents(spark, targets)).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == [len(split(t)) for t in texts]
    assert np.allclose([got[k].target_loss for k in range(len(texts))], expected[0])
    assert np.allclose([got[k].background_loss for k in range(len(texts))], expected[1])
    assert got[61].difference < got[60].difference


def test_distinct_ngrams_grow_with_the_text():
    random = np.random.default_rng(12)
    found = [len(np.unique(np.concatenate(ngrams([str(n) for n in random.integers(0, 10 ** 9, size)])[:2])))
             for size in (50_000, 200_000)]
    assert found[1] > 3.9 * found[0]


def test_blocks_send_lists_only_for_the_ngrams_they_hold():
    texts = [" ".join(f"w{n}" for n in range(start, start + 50)) for start in range(0, 400, 50)]
    for count in (4, 8):
        sent = [_counted([text], block, parts=1 << 20) for block, text in enumerate(texts[:count])]
        grams = sum(len(set(words) | set(pairs)) for words, pairs, _ in (ngrams([text]) for text in texts[:count]))
        assert 0.99 * grams <= sum(map(len, sent)) <= grams          # so twice the text sends twice the lists
        assert all(x for table in sent for x in table["grams"].to_pylist())
