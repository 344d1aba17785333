"""Operators on documents, compared with brute-force versions over small made-up texts."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from corpus_pipeline import keep_good
from dugout.llm import token_files
from dugout.llm.decontamination import cut_hits, drop_contaminated, find_benchmark_hits
from dugout.llm.encoding import SPACED_WORDS, WORDS, PieceEncoder
from dugout.llm.line_templates import drop_template_lines
from dugout.llm.packing import pack_documents
from dugout.llm.passages import remove_repeated_passages
from dugout.llm.quality import score_quality
from dugout.llm.simhash import keep_one_of_each, near_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, line string, key long"


def made_up_texts():
    """Invented prose with copies, near copies, a shared passage, nulls, empty texts and odd characters."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ba", "re", "Ti", "no", "é", "x", "9"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(70)
    texts = [prose(rng.choice([3, 40, 130])) for _ in range(30)]
    texts += [f"{prose(20)}\n{passage}\t{prose(30)}" for _ in range(6)] + [passage] * 3
    texts += [texts[2]] * 5 + [texts[2] + " " + word() for _ in range(5)]
    texts += [None, "", " \n\t ", "one", "a b", "\x1c\x85  x  <|endoftext|>  y \n\n z", prose(9000)]
    return dict(enumerate(texts, start=100))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "extra", None) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct_ids(name, texts, end):
    encoder = Tokenizer.from_file(tokenizer(name))
    encoder.encode_special_tokens = True
    return {i: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in texts.items()}


def test_near_duplicates_equal_all_pairs(documents, texts, empty):
    codes = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in codes}
    while True:
        new = {i: min(label[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if new == label:
            break
        label = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == {i: (f"{codes[i]:016x}", label[i]) for i in codes}
    assert near_duplicates(empty).count() == 0


def test_passages_equal_a_scan_of_all_windows(documents, texts, empty):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents).collect()}
    assert got == expected and sum(r[1] for r in got.values()) > 0
    assert remove_repeated_passages(empty).count() == 0


def test_benchmark_hits_equal_a_scan_of_all_windows(spark, documents, texts, empty):
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    items = {1: texts[130][:400], 2: "one", 3: None, 4: "no such words here at all in any of the texts", 20: " ".join(find(texts[140])[5:30])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = {}
    for item, text in items.items():
        words = find(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        expected[i] = (len(words), len(hit), sorted(found))
    hits = find_benchmark_hits(documents, benchmark).cache()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in hits.collect()} == expected
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {i for i, e in expected.items() if not e[1]}
    cut = documents.join(hits, "doc_id").where("text is not null").select("doc_id", "n_hit", cut_hits(documents["text"], hits["hits"]).alias("cut"))
    assert all(len(find(r.cut)) == expected[r.doc_id][0] - r.n_hit for r in cut.collect())
    assert find_benchmark_hits(empty, benchmark).count() == 0
    assert find_benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_covers_every_token_without_gaps(documents, texts, empty):
    rows = pack_documents(documents, tokenizer("word_bpe_49k.json"), 512, 1).collect()
    own = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == r.piece * 512 and len(r.ids) == 4 * r.length
        own[r.doc_id] = own.get(r.doc_id, b"") + bytes(r.ids)
    assert own == {i: ids.tobytes() for i, ids in direct_ids("word_bpe_49k.json", texts, 1).items()}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1
    assert pack_documents(empty, tokenizer("word_bpe_49k.json"), 512, 1).count() == 0


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    files = token_files.write_token_files(documents, str(tmp_path / "tokens"), tokenizer("byte_bpe_50k.json"), 2).checkpoint()
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_corpus(spark, str(tmp_path / "tokens"), files).collect()}
    start, expected = 0, {}
    for i, ids in direct_ids("byte_bpe_50k.json", texts, 2).items():
        expected[i] = (start, ids.tobytes())
        start += len(ids)
    assert got == expected


@pytest.mark.parametrize("tokens", [[5], [3] * 5000, list(range(4000)), [0, 70000] * 2000 + [9]])
def test_a_damaged_block_is_found(tokens):
    content = token_files.encode_file(np.array([1]), np.array([False]), np.array([len(tokens)]), np.array(tokens))
    assert token_files.decode_file(content)[3].tolist() == tokens
    with pytest.raises(ValueError):
        token_files.decode_file(content[:-1] + bytes([content[-1] ^ 1]))


def test_pieces_encode_as_whole_texts():
    odd = ["a  b", " a\n b ", "it's  they'll\t'd", "\x1c x\x85y z", "<|endoftext|> É ́", "\n\n", "12 3!?  ", "　x   y"]
    for name, pieces in (("word_bpe_49k.json", WORDS), ("byte_bpe_50k.json", SPACED_WORDS)):
        ids, offsets = PieceEncoder(tokenizer(name), pieces).encode(odd, 7)
        whole = direct_ids(name, dict(enumerate(odd)), 7)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x.tolist() for x in whole.values()]


def test_text_counts_of_quality(spark, documents, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for r in score_quality(documents, labels).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not r.base_failed) == (len(words) >= 10 and 100 * len(repeated) <= 20 * len(words))


def test_quality_learns_from_labels(spark):
    """Made-up good and junk texts; the labels cover half of them."""
    rng = random.Random(3)
    good, junk = ("the of and river house green walk old new tree high low sun rain cold warm".split(), "buy now $$$ *** click win cash free deal best offer !!! today only call %%%".split())
    rows = [(i, " ".join(rng.choices(junk if i % 4 == 0 else good, k=40)) + f" {i}") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_boilerplate_goes_but_copies_stay(spark):
    """Twelve unlike texts share a line with a varying number; another text has twelve copies."""
    rows = [(i, f"text number{i} says thing{i}x alone{i}\nPage {i} of the old site\nend{i}q is here now") for i in range(12)]
    rows += [(100 + i, "a copied text of some words\nwith a second line of words") for i in range(12)] + [(200, None), (201, "")]
    out = {r.doc_id: r for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Page 0" in out[0].text and all("Page" not in out[i].text and out[i].n_dropped == 1 for i in range(1, 12) if out[i].n_dropped < 2)
    assert all(out[100 + i].n_dropped == 0 for i in range(12)) and out[200].text is None and out[201].text == ""


def test_lines_shared_by_unlike_texts_go_whatever_their_hash(spark):
    """Of many shared lines, some hash lower than all other lines of their texts; near copies still count once."""
    shared = [[f"{w} pages of this site {v}" for v in ("begin here", "end here")] for w in "abcdefghij"]
    rows = [(100 * k + i, f"{top}\nonly text{k}x{i} has words{i}y{k} like these{k}z{i}\n{end}") for k, (top, end) in enumerate(shared) for i in range(9)]
    copied = [f"line {w} of a longer text that has many versions" for w in "klmnopqrstuvwxyz"]
    rows += [(5000 + i, "\n".join([*copied, f"version{i}"])) for i in range(30)]
    out = {r.doc_id: r.n_dropped for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: 2 if i < 5000 and i % 100 else 0 for i, _ in rows}


def test_short_lines_can_be_templates_but_a_common_beginning_is_none(spark):
    rows = [(i, f"Share\nRead more\nat the end of {w}\nonly text{i} has words{i}y like these{i}z") for i, w in enumerate("abcdefghijkl")]
    out = {r.doc_id: r.text for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: text if i == 0 else text.removeprefix("Share\nRead more\n") for i, text in rows}


def test_documents_without_an_id_are_judged_one_by_one(spark, tmp_path):
    good, other, leak = (" ".join(f"{w}{i}" for i in range(30)) for w in ("good", "other", "leak"))
    rows = [(1, good), (None, good), (None, other), (None, other), (None, leak), (None, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    texts = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())
    assert texts(keep_good(spark, documents, str(tmp_path))) == sorted((i or 0, t) for i, t in rows if t != "short")
    assert texts(keep_one_of_each(documents)) == sorted([(1, good), (0, other), (0, leak), (0, "short")])
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert texts(drop_contaminated(documents, benchmark)) == sorted((i or 0, t) for i, t in rows if t != leak)
