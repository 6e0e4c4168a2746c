"""Corpus operators against plain Python versions, on small rows with nulls, blanks, repeats and clashing columns."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from dichot.llm import byte_bpe, fingerprints, language, lines, near_duplicates, packing, quality_classifier, quality_rules, repeats, token_files, word_tokens
from dichot.llm.queries import SPLIT_PATTERN, vocabulary_file
from dichot.llm.text import Words

SCHEMA = "doc_id bigint, text string, n_words string, row string, hash int"
WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace("w7 ", "X ")), (4, " ".join(WORDS[200:300])), (5, None), (6, ""),
    (7, " \n\t "), (8, "one"), (9, "ONE"), (None, BASE), (10, "Menu \nown line\n\n menu"), (10, "Menu \nown line\n\n menu"),
    (11, "é ß 漢字 \U0001f600  double  spaces\r\n'll it's"), (12, " ".join(WORDS[150:190]) + " tail " + " ".join(WORDS[150:190])),
    (13, "x" * 3000 + " " + "ab " * 500),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "a", "b", 1) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]


def by_text(rows, *columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def test_words_stop_at_text_borders():
    import pyarrow as pa

    words = Words(pa.array(["a b", "", None, " b", "b"]))
    assert words.counts.tolist() == [2, 0, 0, 1, 1]
    assert len(set(words.hashes.tolist())) == 2
    assert words.windows(2)[0].tolist() == [0]


def test_repeats_match_a_count_of_all_windows(docs, empty):
    seen = Counter(tuple(w[i : i + 35]) for _, t in ROWS for w in [split(t)] for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text in ROWS:
        words = split(text)
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected[doc_id, len(words), len(gone), tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    found = repeats.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(split(r.text))) for r in found) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_common_lines_go_and_others_stay_in_order(docs, empty):
    found = lines.drop_common_lines(docs, min_documents=2).where("doc_id in (5, 10, 8)").collect()
    assert by_text(found, "doc_id", "text", "n_lines", "n_dropped") == {(10, "", 4, 3): 2, (5, None, 1, 0): 1, (8, "", 1, 1): 1}
    assert lines.drop_common_lines(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for doc_id, text in ROWS:
        words = [w.lower() for w in split(text)]
        sets[doc_id] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    ids = [i for i in sets if i is not None]
    component = {i: min([i, *(k for k in ids if sets[i] and 100 * len(sets[i] & sets[k]) >= 80 * len(sets[i] | sets[k]))]) for i in ids}
    found = near_duplicates.near_duplicates(docs, size=2).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_family_of_edits_falls_apart_where_all_pairs_say_so(spark):
    """Edits of one text, many of them just short of the threshold, some linked only by another edit."""
    random, texts = np.random.default_rng(3), []
    for i in range(250):
        words = (texts[random.integers(i)] if i % 3 == 2 else BASE).split(" ")
        for k in random.choice(len(words), random.integers(4, 16), replace=False):
            words[k] = f"e{random.integers(10_000)}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for t in texts]
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            if 100 * len(left & sets[b]) >= 80 * len(left | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 20 < len(set(component)) < 230
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), size=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))


def test_unequal_parities_never_outnumber_differences():
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(0, 3000, n).astype(np.uint64)) for n in (0, 1, 50, 2000, 2500)]
    sketches = near_duplicates.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, left in zip(sketches, sets, strict=True):
        for b, right in zip(sketches, sets, strict=True):
            assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(left, right))


def test_byte_bpe_equals_the_library_also_in_chunks(docs, empty):
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    own = byte_bpe.encoding(ranks, SPLIT_PATTERN)
    assert isinstance(own, tiktoken.Encoding)
    encoded = byte_bpe.encode_documents(docs, ranks, SPLIT_PATTERN, chunk=100, overlap=30)
    found = byte_bpe.decode_documents(encoded, ranks, SPLIT_PATTERN).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in found) == Counter(
        (i, tuple(own.encode_ordinary(t or "")), (t or "").encode()) for i, t in ROWS
    )
    assert byte_bpe.encode_documents(empty, ranks, SPLIT_PATTERN).count() == 0


def test_byte_bpe_keeps_blank_lines_whole_wherever_chunks_begin():
    own = byte_bpe.encoding(vocabulary_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)
    for blank in ("\n\n", "\n \n", " \t\r\n\n", "\n\n\x1c", "  "):
        for offset in range(40):
            text = "a" * offset + f"One line.{blank}two more,{blank}漢字{blank}(end)" * 12
            chunks = byte_bpe.overlapping(text, 40, 30)
            pieces = list(byte_bpe.stitched(chunks, [byte_bpe.boundaries(c, SPLIT_PATTERN) for c in chunks], 40, SPLIT_PATTERN))
            assert len(pieces) > 5 and "".join(pieces) == text
            assert [i for piece in pieces for i in own.encode_ordinary(piece)] == own.encode_ordinary(text)


def test_token_files_give_back_all_ids_in_order(spark, docs, empty, scratch):
    definition = vocabulary_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_tokens(docs, os.path.join(scratch, "a"), definition, 50_257, 0)
    found = sorted(token_files.read_tokens(spark, os.path.join(scratch, "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) for r in found)])[:-1].tolist()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in ROWS)
    sums = token_files.read_checksums(spark, os.path.join(scratch, "a")).collect()
    assert by_text(sums, "doc_id", "start", "n_tokens", "ids_crc32") == Counter(
        (r.doc_id, r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) for r in found
    )
    token_files.write_tokens(empty, os.path.join(scratch, "b"), definition, 50_257, 0)
    assert token_files.read_tokens(spark, os.path.join(scratch, "b")).count() == 0
    assert token_files.read_checksums(spark, os.path.join(scratch, "b")).count() == 0


def test_token_files_of_many_documents_ascend(spark, scratch):
    many = spark.range(3_000).selectExpr("if(id < 900, null, id * 7919 % 3001 - 1500) AS doc_id", "repeat(concat(id, ' b '), int(id % 5)) AS text")
    token_files.write_tokens(many.repartition(4), scratch + "/a", vocabulary_file("byte_bpe_50k.json").decode(), 50_257, 0)
    found = sorted(token_files.read_checksums(spark, scratch + "/a").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in many.collect()), key=lambda i: (i is not None, i or 0))
    files = token_files.token_files(spark, scratch + "/a").collect()
    sizes = [sum(len(b.doc_ids) for b in token_files.blocks(f.content)) for f in files]
    assert len(files) == 8 and max(sizes) < 600  # documents without a doc_id share several files


def test_ranges_of_documents_ascend_and_share_a_repeated_doc_id():
    bounds = np.array([token_files.NO_ID, 5, 5, 5, 9])
    ids = np.array([token_files.NO_ID, 4, *[5] * 400, 6, 9, 10])
    places = np.sort(np.random.default_rng(1).integers(-(1 << 63), 1 << 63, len(ids)))
    found = token_files.range_of(ids, places, bounds)
    assert found[[0, 1, -3, -2, -1]].tolist() == [0, 1, 4, 4, 5]
    assert (np.diff(found) >= 0).all() and min(Counter(found[2:-3].tolist()).values()) > 90 and set(found[2:-3]) == {1, 2, 3}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_as_in_their_text_with_a_small_memory(name):
    import pyarrow as pa

    definition = vocabulary_file(name).decode()
    whole, own = Tokenizer.from_str(definition), word_tokens.WordEncoder(definition, most=60)
    whole.encode_special_tokens = True
    ends = ["", ".", "...", ",\"", "'s.", "'.'", "!s", "\u0301.", "\u2019.", ".\u0338", "<|endoftext|>", "='ll", "_", "#$%"]
    for k in range(30):
        words = [f"{stem}{end}" for stem in ("often", f"Éa{k}", f"ж{k}b", f"{k}", f"漢{k}字", "Σ", "") for end in ends]
        texts = [" ".join(words), "\n".join(words[::-1]), None, "  ".join(words)]
        ids, bounds = own.encode(pa.array(texts))
        assert [ids[a:z].tolist() for a, z in zip(bounds, bounds[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
        # What every column has stays, and the memory holds little more than the words of the last one.
        assert "often" in own.known and len(own.known) <= 60 + len(set(" ".join(words).split(" "))) * 4


@pytest.mark.parametrize("bits", [1, 5, 15, 16, 17])
def test_packed_bits_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack_bits(packed, bits, 123, 456) == ids[123:579]).all()


def test_packing_places_each_token_once(docs, empty):
    definition = vocabulary_file("word_bpe_49k.json").decode()
    pieces = packing.pack(docs, definition, 1).collect()
    tokenizer = Tokenizer.from_str(definition)
    assert sum(r.length for r in pieces) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        size = sum(r.length for r in own)
        assert size <= 2048 and size & (size - 1) == 0
    assert packing.pack(empty, definition, 1).count() == 0


def test_fingerprints_of_edits(docs, empty):
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [t or "" for _, t in ordered]
    expected = Counter(
        (i, len(t), hashlib.sha256(fingerprints.with_successor_tail(t, n).encode()).hexdigest())
        for (i, _), t, n in zip(ordered, texts, [*texts[1:], texts[0]], strict=True)
    )
    found = fingerprints.fingerprint_edits(docs).collect()
    assert by_text(found, "doc_id", "n_chars", "edited_sha256") == expected
    assert len({r.fingerprint for r in found if r.doc_id in (None, 1, 2)}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_rule_statistics_and_a_learned_rule(spark, docs, empty):
    def repeated(words):
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        return len({k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)})

    found = quality_rules.with_statistics(docs).select("doc.doc_id", *quality_rules.STATISTICS).collect()
    assert by_text(found, "doc_id", "n_words", "word_chars", "n_repeat_words") == Counter(
        (i, len(w), sum(map(len, w)), repeated(w)) for i, t in ROWS for w in [split(t)]
    )
    # Made-up texts: the bad ones carry symbols.
    texts = [(i, " ".join(f"{w}{'###' if i % 3 == 0 else ''}" for w in WORDS[i : i + 60])) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i, _ in texts], "doc_id bigint, quality int")
    judged, rules = quality_rules.judge(spark.createDataFrame(texts, "doc_id bigint, text string"), labels)
    assert rules and all(r.kept == (r.doc_id % 3 != 0) for r in judged.collect())
    assert quality_rules.judge(empty, labels)[0].count() == 0


def test_rare_languages_are_learned_too(spark):
    # Made-up texts: one document in a thousand is in another language, and one of that kind is repeated often.
    rows = [(i, "the cat sat on the mat", "en") for i in range(3000)] + [(i, "der Hund und die Katze", "de") for i in range(3000, 3003)]
    table = spark.createDataFrame(rows + [(4000, "le chat est sur la table", "fr")] * 2000 + [(None, "x", "it")], "doc_id bigint, text string, lang string")
    model = language.learn_languages(table, vocabulary_file("piece_bpe_32k.model"), max_documents=20)
    assert model.languages == ["de", "en", "fr"]
    assert all(r.lang == r.lang_pred for r in language.identify(table.where("doc_id >= 2990"), model).collect())
    keys = table.where("doc_id is not null").select("doc_id", "lang")
    hashes = sorted((r.h, r.doc_id) for r in keys.where("lang = 'en'").selectExpr("doc_id", "xxhash64(doc_id) h").collect())
    found = [(r.lang, r.doc_id) for r in language.lowest_of_each(keys, 20).collect()]
    assert sorted(found) == sorted([("en", i) for _, i in hashes[:20]] + [("de", i) for i in range(3000, 3003)] + [("fr", 4000)])


def test_languages_and_quality_on_held_out_documents(spark, data_dir, empty):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.learn_languages(table.where("doc_id % 5 != 0"), vocabulary_file("piece_bpe_32k.model"), max_documents=300)
    found = language.identify(table.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert language.identify(empty, model).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id bigint, text string")
    assert {r.lang_pred for r in language.identify(blank, model).collect()} == {"und"}

    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    scorer = quality_classifier.learn_quality(table, labels.where("doc_id % 3 != 1"))
    scored = quality_classifier.score_quality(table, scorer).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.9
    assert quality_classifier.score_quality(blank, scorer).count() == 2


def test_bands_and_threshold_of_quality_follow_from_all_documents(spark, data_dir):
    import pyarrow as pa

    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet")).orderBy("doc_id").limit(100)
    model = quality_classifier.learn_quality(table, labels, max_documents=100)
    values = quality_classifier.measures(pa.array([r.text for r in table.select("text").collect()]))
    assert np.allclose(model.cuts, np.quantile(values, quality_classifier.SHARES, axis=0, method="inverted_cdf").T)
    bad = np.mean([1 - r.quality for r in labels.collect()])
    assert abs(np.mean(model.scores(values) < 0.5) - bad * quality_classifier.CERTAIN) < 0.005
