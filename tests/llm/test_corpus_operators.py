"""Corpus operators against plain versions of their rules, on small texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import byte_pairs, fingerprints, languages, near_duplicates, packing, private_data, quality, secret_scan, toxicity
from ledgerloom.llm.shingles import counted, similarities

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, row long"
WORDS = "river stone garden window market letter winter summer bridge candle forest engine silver paper copper meadow harbour lantern".split()


def sentence(start, n=40):
    return " ".join(WORDS[(start * 7 + i * i + i * start) % len(WORDS)] + str((start + i) % 5) for i in range(n))


# nulls, empty and blank texts, a repeated row, a repeated id, one long text and names that helpers use
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (None, "no id here at all", "en", "a"),
    (3, " \n\t ", "en", None),
    (4, sentence(1), "en", "a"),
    (4, sentence(1), "en", "a"),
    (5, sentence(2), "en", "b"),
    (5, sentence(3), "en", "b"),
    (6, sentence(4, 20_000), "en", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "k", 7) for i, t, lang, s in ODD], COLUMNS)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t), "k", 7) for i, t in enumerate(texts)], COLUMNS)


def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(1, 7)], "doc_id long, toxic int")


def test_ids_stay_exact_beside_a_null_id(spark):
    ids = [None, 2**60 + 1, 2**60 + 3, -5]
    docs = spark.createDataFrame([(i, sentence(n, 30), "en", f"s{n}", 1, "k", 7) for n, i in enumerate(ids)], COLUMNS).coalesce(1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    results = [
        packing.packed(docs),
        secret_scan.scan(docs),
        near_duplicates.classified(docs),
        near_duplicates.one_per_class(docs),
        byte_pairs.token_digests(docs, vocabulary),
        byte_pairs.encoded(docs, vocabulary),
    ]
    for result in results:
        assert {r.doc_id for r in result.collect()} == set(ids)


def test_byte_pairs_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        coder = byte_pairs.BytePairCoder(file.read())
    for text in ["", "aaaaaaa aaa\n\n x<|endoftext|>", "日本語 🙂🙂 it's \t I'LL \0 ½ ", "a　b", sentence(5, 500)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_packing_is_tight_and_free_of_conflicts(spark, odd):
    rows = packing.packed(odd, capacity=1000).toPandas()
    sizes = rows[rows["size"] > 0].groupby("bin_id")["size"].sum()
    assert sizes.max() <= 1000
    assert rows["size"].sum() == sum(len(t or "") for _, t, _, _ in ODD)
    assert rows[rows["size"] == 0]["bin_id"].isna().all()
    # 60 fits both bins, and the tighter one holds its source
    assert packing.best_fit([900, 800, 60], ["a", "b", "a"], [1, 2, 3], 1000)[2][0] == 1
    assert packing.best_fit([900, 800, 60], ["a", "b", "c"], [1, 2, 3], 1000)[2][0] == 0
    assert packing.best_fit([900, 800, 60], ["a", "b", "c"], [3, 3, 3], 1000)[2][0] == 2


def test_near_duplicates_equal_all_pairs(spark):
    base = [sentence(i, 120).split() for i in range(6)]
    texts = [" ".join(b) for b in base] + [" ".join(["changed", *b[1:]]) for b in base[:3]] + [" ".join(base[0])]
    found = {r.doc_id: r.class_id for r in near_duplicates.classified(table(spark, texts)).collect()}

    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    for a, x in enumerate(texts):
        for b, y in enumerate(texts):
            x_, y_ = shingles(x), shingles(y)
            assert (found[a] == found[b]) == ((x_ & y_).total() / (x_ | y_).total() >= 0.8)
    assert near_duplicates.one_per_class(table(spark, texts)).count() == len(set(found.values()))


def test_near_copies_on_a_common_template_are_found(spark):
    def words(name, n):
        return [f"{name}.{i}" for i in range(n)]

    # pairs are 0.82 alike, and 0.6 alike with all other texts
    texts = [" ".join(words("form", 225) + words(f"case{i // 2}", 45) + words(f"copy{i}", 30)) for i in range(240)]
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.classified(table(spark, texts)).collect()}
    assert found == {i: (i - i % 2, 2) for i in range(240)}


def edits(a, b):
    """Edit distance in words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_surrogates_keep_format_and_identity(spark):
    # invented personal data
    texts = ["Mail ann.lee7@mail.example.com or +1 (974) 555-3436.", "ANN: ann.lee7@mail.example.com, 10.20.30.40", "Mr. John Smith paid with 4735 9806 1548 8112"]
    new = [r.text for r in private_data.replaced(table(spark, texts), "k").orderBy("doc_id").collect()]
    address = new[0].split()[1]
    assert address in new[1] and address != "ann.lee7@mail.example.com" and address.endswith("@mail.example.com")
    assert [len(t) for t in (new[0],)] == [len(texts[0])]
    assert not any(old in t for old in ("555-3436", "10.20.30.40", "Smith", "John", "4735") for t in new)
    many = spark.range(20_000).select(F.format_string("%05d-%04d", "id", F.col("id") % 7).alias("e"))
    assert many.select(private_data.scrambled(F.col("e"), "k")).distinct().count() == 20_000


def test_secrets_are_told_from_examples(spark):
    # invented credentials
    own, example = "0123456789abcdef01", "fedcba9876543210aa"
    texts = [f"token = {own}", f"x {example}", f"y {example}", "password:short", *(f"{i} {example}" for i in range(8))]
    rows = secret_scan.scan(table(spark, texts)).orderBy("doc_id").collect()
    assert (rows[0].n_assign, rows[0].n_hex, rows[0].spans) == (1, 1, "assign:0:26,hex:8:26")
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:0:26,hex:8:26").hexdigest()
    assert rows[0].live_spans and rows[1].example_spans == "hex:2:20" and not rows[1].live_spans
    assert rows[3].spans == ""


def test_repositories_and_owners_decide_together(spark):
    # invented credentials: an example all over one source, and a key whose document was copied to another source
    example, leaked = "Ab1" * 9, "Xy7" * 9
    docs = [(i, f"see {example}", "en", "hot") for i in range(12)] + [(20, f"key {leaked}", "en", "a"), (21, f"key {leaked}", "en", "b")]
    rows = {r.doc_id: r for r in secret_scan.scan(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert all((rows[i].spans, rows[i].live_spans, rows[i].example_spans) == ("", "", "owned:4:31") for i in range(12))
    assert all((rows[i].spans, rows[i].live_spans, rows[i].example_spans) == ("owned:4:31", "owned:4:31", "") for i in (20, 21))


def test_letters_named_first_leave_the_inside_of_a_clause_as_it_is(spark):
    """Every character counts as inside a clause, unless it is a mark or a line break."""
    chars = [chr(i) for i in range(0x11000) if not 0xD800 <= i < 0xE000]
    inside = spark.createDataFrame([("".join(chars),)], "text string").select(F.regexp_extract_all("text", F.lit(fingerprints.INSIDE), F.lit(0))).first()[0]
    assert inside == [c for c in chars if c not in fingerprints.MARKS + "\n"]


def test_equal_texts_have_equal_fingerprints(spark):
    texts = ["One. Two, three.\nFour.", "One. Two, three.\nFour.", "One. Two, three.\nFive."]
    rows = fingerprints.fingerprinted(table(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


def test_repeated_windows_are_counted(spark):
    text = "a b c d e f a b c d e g g g g g g g"
    words = text.split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    row = quality.judged(table(spark, [text])).first()
    assert (row.n_words, row.n_repeat_words, row.kept) == (len(words), len(covered), False)


def test_disguised_words_are_restored(spark, sf_dir):
    from ledgerloom.llm.letters import KneserNey, trigram_counts
    from ledgerloom.llm.stored import documents

    counts = trigram_counts(documents(spark, sf_dir).select(F.lit("all").alias("label"), "text")).toPandas()
    restorer = toxicity.Restorer(KneserNey(counts["trigram"].to_numpy(), counts["n"].to_numpy()))
    # disguised on purpose
    assert restorer.words("1d10t stuuuupid tr@sh! n i c e") >= {"idiot", "stupid", "trash", "nice"}


def test_languages_of_held_out_documents(spark, sf_dir):
    from ledgerloom.llm.stored import documents

    docs = documents(spark, sf_dir)
    rows = languages.identified(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_one_large_group_of_near_copies_loses_no_link(spark):
    """Every text shares most of a template; the classes are those of comparing all pairs."""
    base = sentence(3, 90).split()
    texts = []
    for i in range(120):
        words = list(base)
        for k in range(i % 4):
            words[(i * 13 + k * 29) % 90] = f"edit{i % 17}"
        texts.append(" ".join(words))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        alike = similarities([texts[i]] * i, texts[:i]) >= near_duplicates.SIMILARITY
        for j in alike.nonzero()[0]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: r.class_id for r in near_duplicates.classified(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == root


def test_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    texts = [sentence(i % 5, 30 + 7 * i) for i in range(40)] + [""]
    elements, text = counted(texts)
    sketches = near_duplicates.sketches(elements, text, len(texts))
    sets = [set(elements[text == i].tolist()) for i in range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert sum(int(x).bit_count() for x in (sketches[i] ^ sketches[j]).view("uint64")) <= len(a ^ b)


def test_edits_are_located(spark):
    paragraphs = [f"{sentence(i, 12)}. {sentence(i + 1, 9)}, then more." for i in range(20)]
    edited = list(paragraphs)
    edited[11] = edited[11].replace(", then more", ", then less")
    before, after = "\n".join(paragraphs), "\n".join(edited)
    pairs = spark.createDataFrame([(1, before, after), (2, before, before), (3, None, "new"), (4, "", None)], "id long, before string, after string")
    rows = {r.id: r for r in fingerprints.edited_places(pairs).collect()}
    assert set(rows) == {1, 3}
    found = rows[1]
    assert (found.section, found.paragraph, found.old.strip(), found.new.strip()) == (1, 11, "then more.", "then less.")
    assert paragraphs[11][found.start :].startswith("then more")
    assert (rows[3].start, rows[3].old, rows[3].new) == (0, "", "new")


def test_texts_without_marks_are_like_their_edited_selves_for_any_ids(spark):
    """Ids lie further apart than a long can count, and the next text is looked up by descending id."""
    ids = [2**63 - 1, 5, -(2**63) + 1, 2**60 + 1, 2**60 + 3, None]
    texts = [sentence(i, 400) for i in range(5)] + ["的一是不了人我在有他这为之大来以个中上们" * 60]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.compared_with_edits(docs).collect()}
    order = sorted(range(6), key=lambda i: ids[i] if ids[i] is not None else -(2**63), reverse=True)
    for place, i in enumerate(order):
        text, beyond = texts[i], texts[order[(place + 1) % 6]]
        cut = len(text) // 3
        assert rows[ids[i]].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + beyond[:cut]).encode()).hexdigest()
        if ids[i] is not None:  # the last text repeats itself, so that it has few different leaves
            assert 0.35 < rows[ids[i]].near_edited < 0.8


def test_names_without_titles_later_mentions_and_national_phones(spark):
    # people and numbers are made up for the test
    texts = [
        "Dr. Anna Weber called.",
        "Yesterday John Smith left. Smith was tired, and Smithson was not.",
        "Mr. John Smith wrote; later Smith rang 030 1234567 or 06 12 34 56 78.",
        "The river was calm in 2019 and 2020.",
    ]
    rows = [r.text for r in private_data.replaced(table(spark, texts), "k").orderBy("doc_id").collect()]
    for gone in ("Anna", "Weber", "John", "Smith ", "1234567", "12 34 56"):
        assert not any(gone in text for text in rows)
    words = rows[1].split()
    surname = words[2]
    assert words[4] == surname and rows[1].endswith("and Smithson was not.")
    assert rows[2].split()[2] == f"{surname};" or rows[2].split()[2] == surname
    assert rows[2].count(surname) == 2 and rows[0].startswith("Dr. ") and rows[3] == texts[3]
