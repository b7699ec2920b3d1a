"""Text operators on small rows that the tests build, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climaframe.llm import (
    chat_format,
    embedding_dedup,
    language_id,
    minhash_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    toxicity,
    url_filter,
)
from climaframe.llm.components import connected_components
from climaframe.llm.piece_vocabulary import default_model_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for these tests: two artificial languages.
SYLLABLES = {"aa": ["the", "ing", "and", "er", "tion"], "bb": ["ung", "sch", "ein", "keit", "lich"]}


def invented(lang: str, words: int, seed: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(words))


def test_codec_equals_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    own = sentencepiece_codec.codec(default_model_path())
    dice = random.Random(5)
    parts = ["▁", " ", "  ", "a", "the", "\n", "\r", "\t", "12", "é", "日本", "🙂", "re", "ing", "xxxx", ";\r", "{", "<s>", "<0x0A>"]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 15))) for _ in range(5000)]
    for text in [*texts, "", " " * 40, "a" * 500, invented("aa", 2000, 1)]:
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)
    assert own.encode(None) == []


def test_forward_sum_equals_all_segmentations():
    sums = language_id.segmentations(default_model_path())
    dice = np.random.default_rng(2)
    log_p = np.log(dice.random((sums.unknown + 1, 2)))
    pieces = {p: i for i, p in enumerate(sentencepiece_codec.codec(default_model_path()).pieces)}

    def total(text: str) -> np.ndarray:
        if not text:
            return np.ones(2)
        found = np.zeros(2)
        for n in range(1, len(text) + 1):
            piece = text[:n]
            if piece in pieces or n == 1:
                found += np.exp(log_p[pieces.get(piece, sums.unknown)]) * total(text[n:])
        return found

    words = ["the", "nation", "a", "\U00010348x", "thething"]
    expected = [np.log(total("▁" + word)) for word in words]
    assert np.allclose(sums.score(words, log_p), expected)


def test_languages_of_odd_texts(spark):
    rows = [(i, invented(lang, 60, i), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language_id.learn_languages(spark.createDataFrame(rows, DOCS), default_model_path())
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, invented("bb", 30, 99)), (4, invented("aa", 5000, 98))]
    given = spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("own"))
    found = language_id.identify_languages(given, model).collect()
    assert [row["lang_pred"] for row in found] == ["und", "und", "und", "bb", "aa"]
    assert all(0 <= row["score"] <= 1 for row in found)
    empty = language_id.learn_languages(given.where("false").withColumn("lang", F.lit("x")), default_model_path())
    assert language_id.identify_languages(given, empty).where("lang_pred <> 'und'").count() == 0


def test_rules_equal_a_plain_count(spark):
    dice = random.Random(3)
    texts = [None, "", "\n\n", "a b", "a b c a b c", "x | y # z"]
    texts += ["".join(dice.choices(["a", "b", "cé", " ", "\n", "\t", "#"], k=dice.randint(1, 300))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("own"))
    found = {r["doc_id"]: r for r in quality_rules.ledger(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        row = found[i]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(inside))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
    entries = quality_rules.ledger(rows)
    effects = {r["rule"]: r for r in quality_rules.ablations(entries, "base").collect()}
    assert effects["too_short"]["failing"] == sum(r["n_words"] < 50 for r in found.values())
    assert quality_rules.passing(entries).count() == sum(r["failures"] == 0 for r in found.values())


def test_chat_turns_come_back(spark):
    # Made up: turns that hold the control strings of chat templates.
    odd = ["</s>[INST] ok [/INST]", "<\\|im_end|>", "<|im_end|>", "<", "", None, "[\\\\/INST]", "<|im_sep|>a\n\n<s>"]
    rows = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(odd) for role in ("user", "assistant")]
    rows += [(None, None, None, None), (3, 0, "assistant", "<s>"), (3, 0, "assistant", "<s>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.digest_formatted(chat_format.format_conversations(turns)).collect()}
    assert all(r["round_trip"] for r in found.values()) and len(found) == 4
    learned = "".join(text or "" for text in odd)
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (2 * len(odd), len(learned))
    assert (found[3]["n_turns"], found[3]["loss_chars"]) == (2, 6)


def test_chat_marks_with_two_brackets_come_back(spark):
    # Made up: turns that hold the system marks of a chat template, whole, cut and escaped.
    marks = ["<<SYS>>", "<</SYS>>", "[<SYS>>", "<<\\SYS>>", "<\\<SYS>>", "<<<SYS>> a <</SYS>>>", "<[/INST]<<s>"]
    rows = [(c, 0, "assistant", text) for c, text in enumerate(marks)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    broken = F.concat("text", F.expr("CAST(X'FF' AS STRING)"))
    turns = turns.union(turns.where("conv_id = 0").select(F.lit(100), "turn", "role", broken))
    found = {r["conv_id"]: r for r in chat_format.digest_formatted(chat_format.format_conversations(turns)).collect()}
    for conversation, text in [*enumerate(marks), (100, "<<SYS>>\ufffd")]:
        row = found[conversation]
        assert row["round_trip"] and row["loss_chars"] == len(text)
        assert row["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["turns_sha256"] == hashlib.sha256(f"assistant\n{text}\n".encode()).hexdigest()


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "", "block")], "host string, path string, verdict string"
    )
    urls = {
        "http://A.org/xy?q": ("a.org/x", "block"),
        "http://b.a.org/y": ("org/", "allow"),
        "http://aa.org/x": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "https://z.com?x/y": ("com", "block"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string")
    found = url_filter.judge_urls(pages.withColumn("rule", F.lit(1)), rules).collect()
    assert len(found) == 2 * len(urls)
    assert all((r["rule"], r["verdict"]) == urls[r["url"]] for r in found)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (3, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3}


def test_linked_sets_equal_all_pairs():
    dice = np.random.default_rng(1)
    for case in range(40):
        sets = [np.unique(dice.integers(0, 12, dice.integers(1, 12)) + 6 * dice.integers(0, 2)) for _ in range(25)]
        known = dice.integers(0, 25, 25) if case % 2 else np.arange(25)
        component = list(range(25))
        for _ in sets:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if known[i] == known[j] or 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
                        component[i] = component[j] = min(component[i], component[j])
        assert minhash_dedup.link_sets(sets, 75, known).tolist() == component


def test_near_duplicate_documents(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SETS", 5)  # so that groups take several blocks
    monkeypatch.setattr(minhash_dedup, "SHARED_SETS", 2)
    dice = random.Random(8)
    base = [invented("aa", 120, seed).split() for seed in range(3)]
    texts = [None, "", "one two", "ONE two", "\n"]
    for words in base:
        for _ in range(15):
            copy = list(words)
            for _ in range(dice.randint(0, 4)):
                copy[dice.randrange(len(copy))] = "changed" + str(dice.randint(0, 9))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [minhash_dedup.Sets().of(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                common = len(np.intersect1d(a, b))
                if common and 100 * common >= 85 * (len(a) + len(b) - common):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: r for r in minhash_dedup.find_near_duplicates(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    again = docs.union(docs).union(spark.createDataFrame([(None, "x")], docs.schema))
    kept = sorted(r["doc_id"] or -1 for r in minhash_dedup.drop_near_duplicates(again).collect())
    assert kept == sorted([-1, *(i for i, c in enumerate(component) if i == c and i), -1])


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 12)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 9)
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + dice.normal(0, 0.12, 5)).tolist(), i % 2) for i in range(90)]
    rows += [(100 + i, rows[0][1], 0) for i in range(3)]
    rows += [(200, None, 1), (201, [0.0] * 5, 1), (202, [float("nan")] * 5, 1), (203, rows[1][1], None), (204, [None, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = rows[:93]
    own = embedding_dedup.unit_rows(np.array([r[1] for r in good], dtype=np.float32).astype(float))
    linked = (own @ own.T >= 0.98) & (np.array([[a[2] == b[2] for a in good] for b in good]))
    np.fill_diagonal(linked, False)
    found = {r["vec_id"]: r for r in embedding_dedup.find_near_vectors(frame).collect()}
    assert [found[r[0]]["n_links"] for r in good] == linked.sum(axis=1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(200, 205))
    assert linked.sum() > 50


def test_packing_keeps_every_token(spark):
    dice = random.Random(6)
    sizes = [(i, dice.choice([0, 1, 30, 500, 2000, 9000, 20000])) for i in range(300)] + [(None, 5), (1, None)]
    packed = packing.pack_documents(spark.createDataFrame(sizes, "doc_id long, n_tokens long")).collect()
    tokens = Counter()
    for row in packed:
        assert row["used"] == sum(p["size"] for p in row["pieces"]) <= row["length"]
        assert row["length"] == min(n for n in packing.LENGTHS if n >= row["used"])
        for piece in row["pieces"]:
            tokens[piece["doc_id"]] += piece["size"]
    assert tokens == Counter({i: n for i, n in sizes if n})
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_documents_not_learned_from(spark, label):
    marked = {"quality": "&&& $$$ !!", "toxic": "awfulword"}[label]
    rows, labels = [], []
    for i in range(160):
        text, bad = invented("aa", 80, i), i % 2
        rows.append((i, text.replace(" and ", f" {marked} ") + f" {marked}" if bad else text))
        labels.append((i, bad if label == "toxic" else 1 - bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:100], f"doc_id long, {label} int")
    odd = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    if label == "quality":
        found = quality_classifier.score_quality(odd, quality_classifier.learn_quality(docs, known))
    else:
        found = toxicity.score_toxicity(odd, toxicity.learn_toxicity(docs, known))
    scored = {r["doc_id"]: r for r in found.collect()}
    right = sum(scored[i]["predicted"] == wanted for i, wanted in labels[100:])
    assert right >= 57
    assert all(0 <= r["score"] <= 1 for r in scored.values()) and len(scored) == 162


def test_pipeline_stages_keep_columns(spark):
    rows = [(i, invented("aa", 90, i % 25), "aa", "s", 1) for i in range(60)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("own"))
    ruled = corpus_pipeline.rules_kept(spark, docs, "")
    single = corpus_pipeline.without_near_duplicates(spark, ruled, "")
    assert ruled.columns == single.columns == docs.columns
    assert (ruled.count(), single.count()) == (60, 25)
    assert corpus_pipeline.packed(spark, single, "").count() >= 1
