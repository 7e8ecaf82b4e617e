"""Operators on documents, against plain computations over small tables.

All texts are made up for these tests, personal data included.
"""

import hashlib
import os
import random
import re
import subprocess
import sys

import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from tablesmith.llm import language_id, packing, piece_bpe, private_data, simhash, token_rollup
from tests.plan_text import plan_text

SCHEMA = "doc_id long, text string, lang string, source string, key long, bits string, score int, spans string, text_hash long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(seed: int, count: int, letters: str = "abcdefghij") -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices(letters, k=own.randint(2, 7))) for _ in range(count))


def table(spark, texts: list, lang=None):
    """Documents with the given texts, and further columns whose names operators use themselves."""
    rows = [(i, t, lang[i] if lang else "en", "s", 1, "x", 2, "y", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = words(1, 60)
    near = base.split()
    near[30] = "zz"
    return [None, "", "  \n\t ", base, base, " ".join(near), base.upper(), words(2, 60), "one", "one two", "héllo wörld ß İ 你好 😀 end",
            words(3, 30_000), "x" * 50_000, "<|endoftext|> and ▁ marks   here", words(4, 3)]


def plain_fingerprint(text) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    width = min(4, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + width]).encode(), 42) for i in range(len(found) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids: list, linked) -> dict:
    """Smallest id that each id reaches, by trying all pairs."""
    label = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], moved = label[b], True
    return label


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    own = random.Random(5)
    texts = list(odd_texts)
    for seed in range(12):  # chains of texts that differ in a word or two
        text = words(100 + seed, 120).split()
        for _ in range(6):
            text[own.randrange(len(text))] = "qq"
            texts.append(" ".join(text))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(table(spark, texts), 4, 4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts)


def test_anchors_cover_every_pair_within_the_distance():
    import numpy as np
    own = np.random.default_rng(0)
    a = own.integers(0, 1 << 23, 3000)
    b = a ^ (1 << own.integers(0, 23, 3000))
    near, _ = simhash.anchors(a, 1)
    _, reached = simhash.anchors(b, 1)
    assert (reached == near[:, None]).any(axis=1).all()
    assert max(int(x).bit_count() for x in a ^ near) <= 3


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 3)
    texts = [words(9, 200).replace(" ", f" {'q' * (i % 9 + 1)} ", 1) for i in range(20)]
    prints = [plain_fingerprint(t) for t in texts]
    groups = reachable(list(range(20)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(table(spark, texts), 4, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == groups


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark, odd_texts):
    known = tokenizers.Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(table(spark, odd_texts), TOKENIZER, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.length == len(r.ids) <= 2048 and r.start == len(by_doc.get(r.doc_id, []))
        assert r.piece == 0 or r.length == 2048
        by_doc.setdefault(r.doc_id, []).extend(r.ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {i: known.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(odd_texts)}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= sum(r.length for r in rows) // 2048 + 1


def test_loading_the_tokenizer_module_takes_little_memory():
    script = ("import numpy, psutil, regex, tiktoken, tokenizers; used = lambda: psutil.Process().memory_info().rss; "
              "before = used(); import tablesmith.llm.byte_bpe; print(used() - before)")
    ran = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(ran.stdout) < 30_000_000  # bytes, in every worker


def test_very_long_white_space_is_encoded_as_by_the_library(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 600_000, "c"]
    known = tokenizers.Tokenizer.from_file(TOKENIZER)
    lengths = {}
    for row in packing.pack_documents(table(spark, texts), TOKENIZER).collect():
        lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
    assert lengths == {i: len(known.encode(text).ids) + 1 for i, text in enumerate(texts)}


@pytest.mark.parametrize("choose_by", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(choose_by):
    import numpy as np
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    limit = packing.Capacity(tokens=100, documents=4, attention=6000 + 4000, choose_by=choose_by)
    bins, _ = packing.best_fit(lengths, limit)
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 4
    assert np.bincount(bins, lengths ** 2).max() <= 10_000


def test_piece_encoding_is_the_librarys(spark, odd_texts, data_root):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    real = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts = odd_texts + real
    for r in piece_bpe.encode_documents(table(spark, texts), PIECES).collect():
        ids = model.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.ids == ids and r.decoded == model.decode(ids)
    one = piece_bpe.encoding_digests(table(spark, ["", "some words"]), PIECES).collect()[1]
    ids = model.encode("some words", add_eos=True)
    assert (one.n_tokens, one.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())


def test_languages_of_texts_that_were_not_learned_from(spark):
    letters = {"aa": "etaoinshr", "bb": "qzxwvkjyp", "cc": "жшщюяэыбд"}
    names = [n for n in letters for _ in range(60)]
    texts = [words(i, 40, letters[n]) for i, n in enumerate(names)]
    learned = language_id.learn_profiles(table(spark, texts, names).where("doc_id % 2 = 0"))
    found = language_id.predict_language(table(spark, texts, names), learned, "doc_id").collect()
    assert all(r.lang_pred == names[r.doc_id] and 0 <= r.score <= 1 for r in found)
    odd = language_id.predict_language(table(spark, [None, "", "123 .", "x" * 3_000_000]), learned, "doc_id", "key").collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [True, True, True, False]
    assert language_id.learn_profiles(table(spark, [None], [None])) == {}


def test_held_out_accuracy_on_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learned = language_id.learn_profiles(docs.where("doc_id % 3 != 0"))
    rows = language_id.predict_language(docs.where("doc_id % 3 = 0 and lang is not null and length(text) > 200"), learned, "lang").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> dict:
    fine = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
            "card": lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
            "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if fine[k](m[0])] for k, p in PLAIN.items()}


def test_personal_data_is_found_as_by_plain_patterns(spark, odd_texts):
    own = random.Random(3)
    parts = ["a@b.co", "x.y@ex-a.org.", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "+49 (30) 1234-567",
             "+1", "a@b", "@", "..", "é", "😀", "12", " ", "-", "007.1.2.3", "a@b.c@d.e", "5500000000000004", "1 2"]
    texts = odd_texts + ["".join(own.choices(parts, k=own.randint(1, 12))) for _ in range(400)]
    for r in private_data.find_personal_data(table(spark, texts)).collect():
        assert {k: [(s.start, s.end) for s in r[k]] for k in PLAIN} == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]


def test_each_pattern_of_personal_data_runs_once_over_signed_texts_only(spark, odd_texts):
    items = ["a@b.co", "4111 1111 1111 1111", "5500000000000004", "007.1.2.3", "+49 (30) 1234-567"]
    bare = [None, "", "3.5 of 12 in 2024", "1.2.3", "1  2", "٣.٣.٣.٣"]
    texts = [f"x{item}y" for item in items] + odd_texts + bare
    signed = {r.doc_id: r.signed for r in table(spark, texts).select("doc_id", private_data.has_sign(F.col("text")).alias("signed")).collect()}
    assert all(signed[i] for i, text in enumerate(texts) if any(plain_spans(text or "").values()))
    assert not any(signed[i] for i in range(len(texts) - len(bare), len(texts)))
    plan = plan_text(private_data.terms_of_signed_texts(table(spark, texts), private_data.Disclosure()))
    assert plan.count("regexp_extract_all") == len(private_data.ITEMS) + 1


def test_terms_that_reveal_an_item_are_hidden(spark):
    texts = [f"{words(i, 12)} agent Zorbulon wrote to zed@ex.org {words(i + 500, 12)}" for i in range(12)]
    texts += [words(i, 30) for i in range(1000, 1200)]
    texts += ["no data here", None, ""]
    out = {r.doc_id: r for r in private_data.sanitise(table(spark, texts)).collect()}
    assert len(out) == len(texts) and all("zed@" not in (r.text or "") for r in out.values())
    assert all("[EMAIL]" in out[i].text and "Zorbulon" not in out[i].text for i in range(12))
    assert [out[i].text for i in range(12, len(texts))] == texts[12:]
    assert out[0].spans == "y" and out[0].score == 2


def test_copies_weigh_nothing_and_one_closing_line_is_evidence(spark):
    letters = [f"{words(i, 30)} Regards, Jane Quimbly, jane@x.org, Acme Ltd" for i in range(20)]
    notes = [f"{words(i, 12)} agent Zorbulon wrote to zed@ex.org {words(i + 500, 12)}" for i in range(40, 50)]
    texts = letters + notes + notes[:1] * 30 + [words(i, 30) for i in range(1000, 1200)]
    out = {r.doc_id: r.text for r in private_data.sanitise(table(spark, texts)).collect()}
    assert not [t for t in out.values() if "Quimbly" in t or "Zorbulon" in t]


def test_revealing_terms_are_hidden_in_the_whole_text(spark):
    texts = [f"{words(i, 12)} agent Zorbulon wrote to zed@ex.org {words(i + 500, 90)} Zorbulon. {words(i, 3)}" for i in range(12)]
    texts += [words(i, 30) for i in range(1000, 1200)] + ["Zorbulon without the item"]
    out = {r.doc_id: r.text for r in private_data.sanitise(table(spark, texts)).collect()}
    assert not [i for i in range(12) if "Zorbulon" in out[i]]
    assert out[len(texts) - 1] == texts[-1]


def test_terms_written_without_a_space_to_the_item_are_hidden(spark):
    texts = [f"{words(i, 12)}\n{i},cust-88431,jane@x.org,{i * 7}\n{words(i + 500, 12)}" for i in range(12)]
    texts += [f'{{"n":{i},"user":"Zorbulon","mail":"zed@ex.org","at":{i * 7}}}' for i in range(12)]
    texts += [words(i, 30) for i in range(1000, 1200)]
    out = {r.doc_id: r.text for r in private_data.sanitise(table(spark, texts)).collect()}
    assert not [t for t in out.values() if "88431" in t or "Zorbulon" in t]


def test_totals_follow_signed_changes_and_batches_count_once(spark, scratch):
    known = tokenizers.Tokenizer.from_file(TOKENIZER)
    texts = ["one two three", None, "four", ""]
    size = [len(known.encode(t or "").ids) for t in texts]
    counts = token_rollup.count_tokens(table(spark, texts, ["en", "en", None, "de"]), TOKENIZER)
    rollup = token_rollup.TokenRollup(spark, scratch + "/totals")
    read = lambda: {r.lang: (r.n_documents, r.n_tokens) for r in rollup.totals().collect()}
    assert read() == {}
    assert rollup.commit("first", token_rollup.signed_changes(added=counts))
    assert not rollup.commit("first", token_rollup.signed_changes(added=counts))
    assert read() == {"en": (2, size[0]), None: (1, size[2]), "de": (1, 0)}
    revised = counts.where("doc_id = 0").selectExpr("doc_id", "source", "lang", "tokenizer", "tokens + 5 as tokens")
    assert rollup.commit("second", token_rollup.signed_changes(revised, counts.where("doc_id in (0, 3)")))
    assert read() == {"en": (2, size[0] + 5), None: (1, size[2])}


@pytest.mark.parametrize("run", [
    lambda d: simhash.near_duplicates(d), lambda d: packing.pack_documents(d, TOKENIZER), private_data.find_personal_data, private_data.sanitise,
    lambda d: piece_bpe.encoding_digests(d, PIECES), lambda d: token_rollup.count_tokens(d, TOKENIZER),
    lambda d: language_id.predict_language(d, language_id.learn_profiles(d), "doc_id")])
def test_empty_tables_and_rows_of_nulls(spark, run):
    assert run(table(spark, [])).collect() == []
    rows = spark.createDataFrame([(None,) * 9, (None,) * 9, (2 ** 62 + 1, "a b", *[None] * 7)], SCHEMA)
    found = run(rows).collect()
    assert len(found) == 3 and [r.doc_id is None for r in found].count(True) == 2


def test_every_stage_of_the_corpus_pipeline_keeps_the_columns(spark, odd_texts):
    import corpus_pipeline
    docs = table(spark, odd_texts * 3)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "")
        assert after.count() > 0 and (name == "packing" or after.columns == docs.columns)
        docs = docs if name == "packing" else after


def test_the_corpus_pipeline_ends_in_sequences_of_token_ids(spark):
    import corpus_pipeline
    texts = ["one two three", words(8, 5000), None, "héllo 😀"]
    known, sequences, found = tokenizers.Tokenizer.from_file(TOKENIZER), {}, {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, table(spark, texts), "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).extend(r.ids)
        found[r.doc_id, r.start] = sequences[r.sequence_id][r.offset:r.offset + r.length]
    for i, text in enumerate(texts):
        ids = [x for key in sorted(found) if key[0] == i for x in found[key]]
        assert ids == [*known.encode(text or "").ids, packing.SEPARATOR]


def test_documents_without_any_label_stay_in_the_corpus_pipeline(spark):
    import corpus_pipeline
    docs = table(spark, ["one two", None, "12 34", "three"], [None] * 4)
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {(0, None), (3, None)}
