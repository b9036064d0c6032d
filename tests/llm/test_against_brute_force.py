"""Corpus operators against plain Python on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from llm.rows import documents, words
from pyspark.sql import functions as F

from vigil.llm import byte_bpe, chat_windows, decontamination, line_dedup, nearest_examples, secret_scan, signature_trees
from vigil.llm.chat_windows import CONTROL_STRINGS, format_windows, read_back, window_digests
from vigil.llm.statistics import SYMBOLS, text_statistics

SPLIT = "[^\x20\x09-\x0D]+"


def near_copies(count=40, size=60):
    """Texts in families: each member changes one more word of the one before it."""
    texts = []
    for family in range(4):
        own = words(family, size)
        for k in range(count // 4):
            texts.append(" ".join(own))
            own = own[: 5 * k % size] + [f"new{family}{k}"] + own[5 * k % size + 1:]
    return [*texts, texts[0], *(" ".join(words(100 + k, 30)) for k in range(10))]


def shingles(text):
    found = re.findall(SPLIT, text.lower())
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_statistics(spark):
    texts = ["a b c d e a b c d e f", "x\ny\nx\n\n \nx", "TOP # $5 | a", " lead  and trail \n", "a a a a a a a a", "é ß ö"]
    rows = documents(spark, texts).select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for row in rows:
        text = texts[row["doc_id"]]
        found, lines = re.findall(SPLIT, text), [x for x in text.split("\n") if re.search(SPLIT, x)]
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        uses = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if uses[w] > 1 for j in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), sum(c in SYMBOLS for c in text), len(lines) - len(set(lines)), len(repeated)
        )


def expected_components(texts):
    sets, up = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((up[a], up[b]))
            up = [low if x == high else x for x in up]
    return up


def test_near_duplicate_components(spark):
    texts = near_copies()
    found = {r["doc_id"]: r["component_id"] for r in signature_trees.near_duplicate_components(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected_components(texts)


def test_sets_at_the_least_similarity_share_a_key():
    generator = np.random.default_rng(1)
    for _ in range(20_000):
        joint = generator.integers(0, 2**64, 10, "uint64")
        assert (signature_trees.min_hash_keys(joint[:9]) == signature_trees.min_hash_keys(joint[1:])).any()


def test_large_candidate_groups_are_split_without_losing_links(spark):
    texts = near_copies()
    members = signature_trees.measure_sets(documents(spark, texts)).dropDuplicates(["set_id"]).checkpoint()
    linked = signature_trees.linked_sets(documents(spark, texts), members, part_shingles=150)
    merged = {r["set_id"]: r["component"] for r in linked.collect()}
    own = {r["doc_id"]: merged.get(r["set_id"], r["set_id"]) for r in members.collect()}
    expected = expected_components(texts)
    for a, b in combinations(sorted(own), 2):
        assert (own[a] == own[b]) == (expected[a] == expected[b])


def test_lines_one_word_apart_are_removed(spark):
    lines = ["the quick brown fox jumps", "the quick red fox jumps", "the quick brown fox jumps high", "quick brown fox jumps",
             "the brown quick fox jumps", "a b", "a b", "", "completely other words in here", " the quick brown fox jumps "]
    texts = ["\n".join(lines[:5]), "\n".join(lines[5:]), lines[0]]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: lines[0] + "\n" + lines[4], 1: "a b\n\ncompletely other words in here", 2: ""}


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_line_dedup_equals_comparing_all_lines(spark):
    chosen = random.Random(4)
    lines = [" ".join(chosen.choices("abc", k=chosen.randint(1, 7))) for _ in range(160)]
    texts = ["\n".join(lines[k:k + 8]) for k in range(0, 160, 8)]
    expected, earlier = [], []
    for start in range(0, 160, 8):
        kept = []
        for line in lines[start:start + 8]:
            own = line.split()
            near = any(own == e or (min(len(own), len(e)) >= 3 and one_word_apart(own, e)) for e in earlier)
            earlier.append(own)
            kept += [] if near else [line]
        expected.append("\n".join(kept))
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_line_dedup_takes_very_long_texts(spark):
    many, long = "\n".join(["the same line again"] * 100_000), " ".join(f"w{i}" for i in range(100_000))
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, [many, long, long + " more"])).collect()}
    assert rows == {0: "the same line again", 1: long, 2: ""}


def test_passages_of_a_benchmark_are_found(spark):
    item, near = words(1, 40), words(2, 60)
    changed = [*near[:30], "changed", *near[31:]]
    texts = [" ".join([*words(3, 200), *item, *words(4, 50)]), " ".join(words(5, 300)), " ".join([*words(6, 20), *changed]).upper()]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(near))], "item_id bigint, text string")
    for at_once in (1, 100):
        found = decontamination.find_contamination(documents(spark, texts), items, at_once).collect()
        assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(0, 7, 200), (2, 8, 20)}
    assert [r["doc_id"] for r in decontamination.without_contaminated(documents(spark, texts), items).collect()] == [1]


def repeated_items(text, items):
    """Similarity and first word for each item by the best of all windows of its length."""
    def uses(text):
        found = text.split()
        return [tuple(found[k:k + 5]) for k in range(len(found) - 4)]

    best, own = {}, uses(text)
    for i, item in enumerate(map(uses, items)):
        for start in range(len(own) - len(item) + 1):
            a, b = Counter(own[start:start + len(item)]), Counter(item)
            similarity = (a & b).total() / (a | b).total()
            if similarity >= 0.8 and similarity > best.get(i, (0, 0))[0]:
                best[i] = similarity, start
    return best


def test_edited_items_are_all_found():
    items = [" ".join(words(k, 49 + k % 11)) for k in range(400)] + ["a b " * 12, "a " * 20]
    texts = ["a b " * 20 + "a " * 30]
    for k, item in enumerate(items[:400]):
        edited = item.split()
        edited[(7 * k) % len(edited)] = "changed"
        texts.append(" ".join([*words(1000 + k, k % 9), *edited, *words(2000 + k, 5)]))
    found = dict(decontamination.ItemIndex(list(range(len(items))), pa.array(items)).search(pa.array(texts)))
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        near = items if k == 0 else items[k - 1:k]
        expected = {i + max(k - 1, 0): match for i, match in repeated_items(text, near).items()}
        assert {i: match[:2] for i, match in found.get(k, {}).items()} == expected


def test_items_cut_short_are_found(spark):
    item = words(1, 59)
    texts = [" ".join(part) for part in (item[:-1], item[1:], item[6:-5], item[6:-6])]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = decontamination.find_contamination(documents(spark, texts), items).collect()
    assert {(r["doc_id"], r["similarity"], r["first_word"], r["n_words"]) for r in found} == {
        (0, 54 / 55, 0, 58), (1, 54 / 55, 0, 58), (2, 44 / 55, 0, 48)
    }
    assert [r["doc_id"] for r in decontamination.without_contaminated(documents(spark, texts), items).collect()] == [3]


def test_every_token_run_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    first, second = "madeUp1" * 5, "notReal2" * 4
    texts = [f'see {{"aws_secret_access_key":"{first}","session_token_value":"{second}"}} here', f"{first},{second},{first}", "a_long_name_without_digits 12"]
    found = secret_scan.find_candidates(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["word"], r["candidate"], r["before_1"], r["after_1"]) for r in found) == [
        (0, 1, first, "see", "here"), (0, 1, second, "see", "here"), (1, 0, first, "", ""), (1, 0, first, "", ""), (1, 0, second, "", "")
    ]


def test_passwords_are_candidates(spark):
    # Made-up passwords: letters only, short, and assigned within one word; prose is none.
    texts = ["password: correcthorse now", "PASSWORD=opensesame", "use hunter2x9 or sunFlower today", "nothing remarkable happened: no"]
    found = secret_scan.find_candidates(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["candidate"]) for r in found) == [
        (0, "correcthorse"), (1, "PASSWORD=opensesame"), (2, "hunter2x9"), (2, "sunFlower")
    ]


def test_tokens_equal_those_of_another_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    tokens = byte_bpe.read_ranks(open(path, "rb").read())
    other = tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    texts = ["", "Don't  stop\n\n now\t", "<|endoftext|> 12345 ▁x", "日本語 и русский 👩‍👩‍👧", "\x00\x7f­", "a" * 5000]
    for row in byte_bpe.round_trip_digests(documents(spark, texts), path).collect():
        ids = np.array(other.encode_ordinary(texts[row["doc_id"]]), "<u4").tobytes()
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_nearest_examples_are_exact():
    generator = np.random.default_rng(1)
    vectors = np.where(generator.random((700, 12)) < 0.2, generator.random((700, 12)), 0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = nearest_examples.Examples.of(np.arange(700) * 3, generator.random(700).round(), vectors)
    for query in vectors[:60]:
        terms = np.flatnonzero(query)
        found, scores = index.nearest(terms, query[terms], None)
        best = np.sort(vectors @ query)[::-1][: nearest_examples.NEIGHBOURS]
        assert np.allclose(scores, best[best > 0][: len(scores)], atol=1e-6) and len(found) == (best > 0).sum()


def test_chat_windows_hold_every_turn_and_target_once(spark):
    # Made-up chat turns, some of them full of control strings.
    said = ["", "\\", "<\\|im_end|>", "".join(CONTROL_STRINGS), None, "long " * 300, "a\nb", "plain text"]
    rows = [(c, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], said[(c + t) % len(said)]) for c in range(8) for t in range(9)]
    rows += [(None, None, None, None), (99, 0, "odd\nrole\\", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = format_windows(turns, budget=120).checkpoint()
    back = sorted((str(r["conv_id"]), r["i"], r["role"], r["text"]) for r in read_back(windows).collect())
    assert back == sorted((str(c), t or 0, r or "", x or "") for c, t, r, x in rows)
    loss = {r["conv_id"]: r["loss_chars"] for r in window_digests(windows).collect()}
    assert all(loss[c] == sum(len(x or "") for k, _, r, x in rows if k == c and r == "assistant") for c in range(8))
    assert windows.where("window > 0").count() > 8
    assert format_windows(turns.limit(0)).count() == 0


def test_windows_repeat_all_history_that_fits(spark):
    # Made-up chats of short turns, with and without a system turn.
    rows = [(c, t, "system" if c == t == 0 else ("user", "assistant")[t % 2], "x" * (t * 7 % 20)) for c in range(2) for t in range(400)]
    tokens = [-(-(t * 7 % 20) // 4) + 4 for t in range(400)]
    given = F.ceil(F.length("text") / 4) + 4
    windows = format_windows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), budget=1600, tokens=given).collect()
    assert len(windows) == 6
    for row in windows:
        past = next(t["i"] for t in row["turns"] if not t["repeated"] and (t["i"] or not row["window"]))
        fits = [i for i in range(past) if sum(tokens[i:past]) <= 400 or (i == 0 and row["conv_id"] == 0)]
        assert [t["i"] for t in row["turns"] if t["repeated"]] == fits
    few = format_windows(spark.createDataFrame(rows[400:406], "conv_id bigint, turn bigint, role string, text string"), budget=40, history_share=0.5, tokens=given)
    assert [t["i"] for t in few.where("window = 1").first()["turns"] if t["repeated"]] == [0, 1, 2]


def test_windows_keep_to_their_budget(spark):
    # Made-up chats with a long system turn, some in Chinese.
    said = ["long words here " * 40, "\u4f60\u597d\u4e16\u754c" * 12, "short", "{1: 23}" * 9]
    rows = [(c, t, "system" if t == 0 else ("user", "assistant")[t % 2], said[0] if t == 0 else said[1 + (c + t * t) % 3]) for c in range(4) for t in range(60)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    sizes = {(r["conv_id"], r["turn"]): r["n"] for r in turns.select("conv_id", "turn", chat_windows.count_tokens(F.col("text")).alias("n")).collect()}
    windows = format_windows(turns, budget=900).checkpoint()
    for row in windows.collect():
        assert row["turns"][0]["i"] == 0 and sum(sizes[row["conv_id"], t["i"]] for t in row["turns"]) <= 900
    found = {r["conv_id"]: r for r in window_digests(windows).collect()}
    for c in range(4):
        own = [row for row in rows if row[0] == c]
        loss = "".join(text for *_, role, text in own if role == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for *_, role, text in own).encode()).hexdigest()
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_null_texts_have_no_words():
    found = signature_trees.words_of(pa.array([None, "", "a b"]))
    assert found.ends.tolist() == [0, 0, 0, 2]
