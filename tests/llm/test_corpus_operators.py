"""The corpus operators on small made-up rows, against plain versions of the same rules."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from certwatch.llm import archives, contamination, near_duplicates, personal_data, quality, repeats, sharding, subwords, token_files, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd white space, nothing at all, and one long text."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "été", "d'où", "it's", "42", "x.", "中文", "naïve", "gamma"] + [f"w{k}" for k in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(40)
    near = base.split()
    near[7] = "changed"
    return [
        None, "", "   ", "one", "two words", base, base, " ".join(near), base.upper(), text(60) + "\n" + passage, text(80) + " " + passage + "\n" + passage,
        "a" * 700, "line one here\nline one here\n\n\nline two", "tabs\tand odd  spaces \x1c here  \n\n  end ", text(9000), *(text(rng.randint(1, 90)) for _ in range(30)),
    ]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame([(k, text, "x", k) for k, text in rows], "doc_id long, text string, kept string, document long")
    return frame.repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_empty_tables(spark, no_docs, scratch_dir):
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    token_files.write_tokens(no_docs, f"{scratch_dir}/tokens", TOKENIZER, end_id=2)
    for result in [
        quality.ledger(no_docs), quality.keep_good(no_docs), personal_data.find_personal_data(no_docs), personal_data.mask_personal_data(no_docs),
        near_duplicates.near_duplicate_groups(no_docs), sharding.assign_shards(no_docs), repeats.remove_repeats(no_docs), subwords.encode_corpus(no_docs, RANKS),
        contamination.find_leaks(no_docs, items), contamination.remove_leaking(no_docs, items), archives.read_archives(archives.write_archives(pages, f"{scratch_dir}/warc")),
        token_files.read_tokens(spark, f"{scratch_dir}/tokens"), url_rules.judge_urls(pages, spark.createDataFrame([], url_rules.RULE_SCHEMA)),
    ]:
        assert result.collect() == []


def test_quality_measurements_and_policies(docs, rows):
    found = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for k, text in rows:
        words, windows, covered = WORD.findall(text or ""), {}, set()
        for at in range(len(words) - 4):
            windows.setdefault(tuple(words[at : at + 5]), []).append(at)
        for places in windows.values():
            if len(places) > 1:
                covered.update(w for at in places for w in range(at, at + 5))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[k][name] for name in quality.MEASURES) == expected
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if not r.failures & quality.STANDARD.mask}
    rejected = {r.rule: r for r in quality.ablation(quality.ledger(docs), quality.BASE).collect()}
    assert rejected["few_words"].failed == sum(r.n_words < 10 for r in found.values())


def test_personal_data_plain_and_disguised(spark):
    """The identifiers are made up; the card number is a published test number."""
    texts = {
        1: "mail a.b@mail.example.com or +1 (555) 010-0199, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25",
        2: "write to ann (at) example (dot) org now", 3: "call plus one five five five zero one zero zero one nine nine today",
        4: "ｊｏｅ＠example.net", 5: "look at the dot on the map", 6: None, 7: "x" * 50_000 + "@", 8: "9" * 50_000,
        9: "bob at mail dot example dot com",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.disguised) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "a.b@mail.example.com", False), ("phone", "+1 (555) 010-0199", False), ("card", "4111 1111 1111 1111", False), ("ip", "10.0.0.25", False)]
    assert found[2] == [("email", "ann (at) example (dot) org", True)]
    assert ("phone", "plus one five five five zero one zero zero one nine nine", True) in found[3]
    assert found[9] == [("email", texts[9], True)]
    assert found[4] == [("email", "ｊｏｅ＠example.net", True)]
    assert found[5] == found[6] == found[7] == found[8] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2] == "write to <EMAIL> now" and masked[6] is None and masked[5] == texts[5]


@pytest.mark.parametrize(
    "address",
    [
        "ann at example dot de", "ann@example dot fr", "ann at example dot co dot uk", "ann at example dot in", "ann at mail dot example dot es",
        "ann@example dot museum", "ann (at) example dot berlin", "ann [at] mail dot example dot versicherung",
    ],
)
def test_disguised_addresses_of_any_country(address):
    """The addresses are made up."""
    text = f"Write to {address}, please."
    assert personal_data.mask(text) == "Write to <EMAIL>, please."


@pytest.mark.parametrize("address", ["one two seven dot zero dot zero dot one", "One dot one dot one dot one", "one zero dot zero dot two-five dot nine", "one nine two dot one six eight dot zero dot one"])
def test_spelled_ip_addresses(address):
    """The addresses are made up."""
    assert personal_data.mask(f"Ping {address} first.") == "Ping <IP> first."


def test_dots_in_prose_are_no_addresses():
    for text in ["look at the dot in the middle", "look at the dot on the map", "aim at each dot to score", "la dot de la reine"]:
        assert personal_data.mask(text) == text


def test_near_duplicate_groups(docs, rows):
    sets = {}
    for k, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, g in group.items() if k == g}


def test_repeated_passages(docs, rows):
    found, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for k, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        assert found[k].remaining == bytes(np.frombuffer(data, np.uint8)[~gone]), k
        assert sum(s.end - s.start for s in found[k].spans) == gone.sum()


def test_token_files_and_subwords(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    token_files.write_tokens(docs, f"{scratch_dir}/tokens", TOKENIZER, end_id=2)
    stored = {r.doc_id: r for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(token_files.read_tokens(spark, f"{scratch_dir}/tokens")).collect()}
    decoded = {r.doc_id: r for r in subwords.decode_corpus(subwords.encode_corpus(docs, RANKS, owners=4), RANKS).collect()}
    start = 0
    for k, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert stored[k].ids == [*ids, 2] and stored[k].start == start, k
        assert sums[k] == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert decoded[k].ids == ids and decoded[k].decoded == (text or "").encode()
        start += len(ids) + 1


def test_benchmark_items_are_found_and_clean_texts_stay(spark):
    """Items and documents are invented words."""
    rng = random.Random(3)
    text = lambda n: " ".join(f"v{rng.randint(0, 5000)}" for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([15, 20, 33, 47, 59, 200])] + [(90, "too short"), (91, None)]
    docs = [(k, f"{text(k * 7 + 3)} {item} {text(40)}") for k, (_, item) in enumerate(items[:6])]
    changed = items[3][1].split()
    changed[20] = "other"
    docs += [(10, text(50) + " " + " ".join(changed).upper() + "!! " + text(9)), (11, text(400)), (12, None), (13, items[0][1][: len(items[0][1]) // 2])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items).collect()) == [*((k, k) for k in range(6)), (10, 3)]
    assert {r.doc_id for r in contamination.remove_leaking(docs, items).collect()} == {11, 12, 13}


def test_long_benchmark_items_are_found_with_both_ends_changed():
    """Items and texts are invented words; a sixteenth of each copy is changed at either end."""
    rng = random.Random(4)
    words = lambda n: [f"v{rng.randint(0, 5000)}" for _ in range(n)]
    items = [words(n) for n in (80, 120, 200, 250, 300, 300, 300, 1000) for _ in range(5)]
    texts = []
    for item in items:
        cut = len(item) // 16
        texts.append(" ".join(words(rng.randint(0, 50)) + words(cut) + item[cut:-cut] + words(cut) + words(30)))
    leaks = contamination.Items(list(range(len(items))), [" ".join(item) for item in items]).leaks(pa.array(texts))
    assert sorted(leaks) == [(k, k) for k in range(len(items))]


def test_shards_are_even_and_move_little(spark, docs, rows):
    placed = sharding.assign_shards(docs, shards=7).collect()
    counts = Counter(r.shard for r in placed)
    assert max(counts.values()) - min(counts[k] for k in range(7)) <= 1
    for shard in counts:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(counts[shard]))
    texts = dict(rows)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 16, zlib.crc32((texts[r.doc_id] or "").encode())) for r in placed)
    many = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(many, shards=n).collect()} for n in (20, 21))
    assert sum(before[k] != after[k] for k in before) < len(before) / 2


def test_archives_round_trip(spark, scratch_dir):
    """The pages are made up."""
    pages = [(k, f"http://a.example/{k}\n", f"<html>{'page ' * (k % 7 + 20)}{k % 30}</html>".encode()) for k in range(90)] + [(90, None, None), (91, "x", b"tiny"), (92, "x", b"tiny"), (None, "x", b"tiny")]
    written = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary"), f"{scratch_dir}/warc")
    found, first = {r.page_id: r for r in archives.read_archives(written).collect()}, {}
    for k, _, payload in pages:
        payload = payload or b""
        source = first.setdefault(payload, k) if len(payload) >= 100 else k
        r = found[k]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, payload) if source == k else ("revisit", source, None))


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/d", "block"), (None, "/", "block")]
    urls = {
        "http://a.example.net/en/x?q": ("example.net/en/", "allow"), "HTTP://A.EXAMPLE.NET/fr/": ("net/", "block"), "http://net": (None, "allow"), "http://example.com/de/#x": ("example.com/d", "block"),
        "http://notexample.com/de/": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "http://" + "a." * 9000 + "net/": ("net/", "block"),
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate([*urls, *urls])], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).collect()
    assert len(found) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.url] for r in found)


def test_new_words_are_encoded_side_by_side_with_the_ids_of_the_whole_text():
    encoder = token_files.Encoder(TOKENIZER)
    inner, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return inner.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"wörd{k} {k}, x\n\n  it's" for k in range(300)), "tab\tand end \n", "", "  wide　 \x1f ctl", "日本 語。 <|endoftext|> a"]
    ids, offsets = encoder.encode(token_files.Texts(pa.array(texts)), 2)
    alone = [[*inner.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == alone
    assert len(given) < 20
