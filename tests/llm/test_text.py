"""Text operators against plain Python over small texts made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from partsmart.llm import bpe, jaccard, lines, packing, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    """Copies, near copies, repeated lines, odd characters, empty and null texts."""
    rng = random.Random(5)
    pool = [a + b for a in "ka lo mi ne ru sa".split() for b in "do fi gu ha je na".split()]
    base = [" ".join(rng.choice(pool) for _ in range(60)) for _ in range(8)]
    out = [None, "", " \n\t", "one", "One  ONE", "a b c d", "Ünï cödé  x <|endoftext|> don't", base[0] * 30]
    for text in base:
        tokens = text.split()
        tokens[30] = "changed"
        out += [text, text, " ".join(tokens), text + "\n" + base[0], "new line of exactly nine words stands here alone\n" + text]
    return [(i * 3, t) for i, t in enumerate(out)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en" if i and i % 2 else None, "s", None, 0.5) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, made_up_texts()).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, [])


def test_tree_encoding_equals_the_library():
    rng = random.Random(1)
    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    alphabets = ["ab", "the in", "0123", ".'s", "  \n", "éß漢", "TheIn", "a1,"]
    for leaf in (16, 100):
        encoder = bpe.Encoder(vocabulary("byte_bpe_50k.json"), leaf=leaf)
        for _ in range(300):
            text = "".join(rng.choice(rng.choice(alphabets)) if rng.random() < 0.1 else "a" for _ in range(50))
            text += "".join(rng.choice(alphabets[rng.randrange(8)]) * rng.randrange(1, 90) for _ in range(6)) + "<|endoftext|>x" * (rng.random() < 0.2)
            ids = whole.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == ids
            assert encoder.decode(ids) == whole.decode(ids, skip_special_tokens=False) == text


def test_encoded_texts(docs, nothing):
    path = vocabulary("byte_bpe_50k.json")
    got = {r.doc_id: r for r in bpe.fingerprint_round_trips(docs, path).collect()}
    assert len(got) == len(made_up_texts())
    for i, text in made_up_texts():
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.doc_id: len(r.ids) for r in bpe.encode_texts(docs, path).collect()} == {i: r.n_tokens for i, r in got.items()}
    assert bpe.encode_texts(nothing, path).count() == 0


def test_packing_is_gapless_and_tight(docs, nothing):
    path, limit = vocabulary("word_bpe_49k.json"), 64
    rows = packing.pack_documents(docs, path, limit).collect()
    whole = Tokenizer.from_file(path)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    total = 0
    for i, text in made_up_texts():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for n, start in enumerate(range(0, len(ids), limit)):
            piece = ids[start : start + limit]
            crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
            assert (pieces[i, n].start, pieces[i, n].length, pieces[i, n].ids_crc32) == (start, len(piece), crc)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= limit
    alone = sum(2 * r.length > limit for r in rows)  # no two of these fit into one sequence
    assert len(sequences) <= max(-(-total // limit), alone) + 1
    assert packing.pack_documents(nothing, path, limit).count() == 0


def test_fullest_sequence_beats_no_combination():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        chosen = packing.fullest(counts, 40)
        first = max(counts)
        assert chosen[first] >= 1 and all(n <= counts[k] for k, n in chosen.items())
        spread = [range(n + 1) for n in counts.values()]
        sums = [sum(k * n for k, n in zip(counts, c)) for c in itertools.product(*spread) if dict(zip(counts, c))[first]]
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 40)


def brute_components(rows):
    sets = {}
    for i, t in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(tokens[k : k + 5]) for k in range(max(1, len(tokens) - 4))} if tokens else set()
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [jaccard.BLOCK, 150])
def test_similar_documents_equal_all_pairs(docs, block):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, block=block).collect()}
    assert got == brute_components(made_up_texts())


def test_chains_of_shared_lines_do_not_group_documents(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))  # made-up words
    line = [words(25) for _ in range(61)]
    chain = [(i, f"{line[i]}\n{words(60)}\n{line[i + 1]}") for i in range(60)]
    long = words(100).split()
    copies = [(100 + i, " ".join([*long[:i], "changed", *long[i + 1 :]])) for i in range(0, 100, 5)]
    sketched = jaccard.sketches(documents(spark, chain + copies))
    groups = {r.id: r.component for r in jaccard.candidate_groups(sketched).collect()}
    assert {groups[i] for i, _ in copies} == {100}
    sizes = [list(groups.values()).count(g) for g in set(groups.values()) if g < 100]
    assert max(sizes, default=1) <= 10
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(documents(spark, chain + copies)).collect()}
    assert got == {i: i for i, _ in chain} | {i: 100 for i, _ in copies}


def test_filters_on_shortened_texts_run_the_cut_once(docs, capsys):
    lines.drop_repeated_lines(docs).where("n_dropped_lines = 0 or text != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_one_similar_document_stays(docs, nothing):
    kept = jaccard.keep_first_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_components(made_up_texts()).items() if i == c}
    assert jaccard.keep_first_similar(nothing).count() == 0


def test_repeated_lines_equal_a_sequential_pass(docs, nothing):
    seen, want = [], {}
    for i, text in made_up_texts():
        kept = []
        for line in (text or "").split("\n"):
            tokens = line.lower().split()  # the made-up texts have no other white space or capitals
            if any(tokens == s or min(len(tokens), len(s)) >= 8 and lines.within_one_edit(tokens, s) for s in seen):
                continue
            if tokens:
                seen.append(tokens)
            kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    rows = lines.drop_repeated_lines(docs)
    assert rows.columns == [*docs.columns, "n_dropped_lines"]
    got = {r.doc_id: r.text for r in rows.collect()}
    near = {i for i in want if want[i] != got[i]}
    assert not near
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_short_lines_repeat_word_for_word(spark):
    rows = [(1, "Read more\n\nshare this page"), (2, "read  more\n\nshare that page"), (3, "Read more\nshare this page")]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nshare that page", 1), 3: ("", 2)}


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    said, near = "one two three four five six seven eight nine", "one two three four five six seven eight ten"
    alone, other = "a line that stands nowhere else in these few texts", "another line that no other text of the test holds"
    rows = [(1, said), (5, f"{alone}\n{near}"), (5, f"{near}\n{other}"), (5, f"{near}\n{other}"), (None, said)]
    docs = documents(spark, rows).selectExpr("*", "1 AS repeating", "2 AS lines", "3 AS n_dropped_lines")
    got = lines.drop_repeated_lines(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    want = [(1, said, 0), (5, alone, 1), (5, other, 1), (5, other, 1), (None, said, 0)]
    assert sorted(((r.doc_id, r.text, r.n_dropped_lines) for r in got.collect()), key=str) == sorted(want, key=str)
    assert got._jdf.queryExecution().executedPlan().toString().count("remaining(") <= 4  # planned once, not once per column


def test_one_of_several_equal_rows_stays(spark):
    text = "one two three four five six seven eight nine"
    kept = jaccard.keep_first_similar(documents(spark, [(1, text), (1, text), (2, text), (3, "other words"), (None, text), (None, text)]))
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 0, 1, 3]


def brute_counts(text):
    tokens = (text or "").split()
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    full = [x for x in (text or "").split("\n") if x.split()]
    return len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)), len(covered)


def test_quality_counts_equal_plain_python(docs, nothing):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in made_up_texts():
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == 0


def test_limits_follow_the_group(spark):
    """Symbols are usual in one source and not in the other; the texts are made up."""
    plain = " ".join(f"word{i}" for i in range(30))
    rows = [(i, plain.replace("word", "w#o#r#d#") if i % 2 else plain, "en", "code" if i % 2 else "news", 0, 0.0) for i in range(500)]
    rows.append((1000, plain.replace("word", "w#o#r#d#"), "en", "news", 0, 0.0))
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(500))


def test_toxicity_reads_clauses(spark, docs):
    """The insults and labels are made up."""
    rng = random.Random(3)
    pool = [a + b + c for a in "ka lo mi ne".split() for b in "do fi gu ha".split() for c in "ra se ti".split()]
    rows, labels = [], []
    for i in range(400):
        tokens = [rng.choice(pool) for _ in range(40)]
        bad = i % 4 == 0
        if bad:
            tokens[10], tokens[25] = "snurfel", "grobnik" + rng.choice("abc")
        rows.append((i, " ".join(tokens) + ".", "en", "s", 0, 0.0))
        labels.append((i, 1, int(bad)))
    corpus = spark.createDataFrame(rows, SCHEMA)
    grammar = toxicity.learn(corpus, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(corpus, grammar).collect()}
    held_out = [i for i in scores if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in held_out)
    lexicon = toxicity.Lexicon(grammar.insults)
    weigh = lambda text: toxicity.features(text, lexicon)[1]
    assert weigh("You are a snurfel and not wanted here") == weigh("You are a snurfel") > weigh("you are not a snurfel") > 0
    assert weigh("he said: you are a snurfel") < weigh("he said so. you are a snurfel")
    lowest = toxicity.score("", grammar.weights, lexicon)
    assert {r.score for r in toxicity.score_texts(docs.where("text is null or text = ''"), grammar).collect()} == {lowest}
    nobody = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, nobody).columns == docs.columns


def brute_weights(tokens, insults):
    """The weight of every sentence, each insult and threat judged by looking around it."""
    out, weight = [], 0.0
    for i, token in enumerate(tokens):
        sentence = max((k + 1 for k in range(i) if tokens[k] in ".!?;\n|"), default=0)
        clause = max((k + 1 for k in range(i) if tokens[k] in ".!?;\n|,:"), default=0)
        near = tokens[max(clause, i - 4) : i]
        factor = (0.3 if any(t in toxicity.NEGATIONS for t in near) else 1) * (0.5 if any(t in toxicity.REPORTS for t in tokens[sentence:i]) else 1)
        if token in insults:
            weight += insults[token] * factor * (1.25 if any(t in toxicity.TARGETS for t in tokens[sentence:i]) else 1)
        elif token in toxicity.TARGETS:
            threat = max((k for k in range(len(near)) if near[k] in toxicity.THREATS), default=None)
            if threat is not None and not any(t in toxicity.TARGETS for t in near[threat:]):
                weight += toxicity.ATTACK_WEIGHT * factor
        elif token in ".!?;\n|":
            out.append(weight)
            weight = 0.0
    return [*out, weight]


def test_composed_transducers_equal_a_look_around_every_word():
    """The insults are made up."""
    rng = random.Random(9)
    insults = {"snurf": 2.0, "grobn": 0.7}
    pool = ["snurf", "grobn", "kill", "hurt", "you", "them", "not", "never", "said", ".", ",", "\n", *["word"] * 8]
    lexicon = toxicity.Lexicon(insults)
    for _ in range(2000):
        tokens = [rng.choice(pool) for _ in range(rng.randrange(30))]
        weights = brute_weights(tokens, insults)
        got = toxicity.features(" ".join(tokens), lexicon)
        assert got[:2] == pytest.approx((math.log1p(max(weights)), math.log1p(sum(weights))))
    far = "you snurfel" + " word" * 500_000  # two stretches
    assert toxicity.features(far + " you snurfel", lexicon)[1] == pytest.approx(math.log1p(2 * 2.5))


def test_only_texts_with_weighty_words_are_read_word_by_word():
    # made-up insults, more than one search looks for
    rnd = random.Random(5)
    insults = {"".join(rnd.choices("bdfgklmnrstzéö'", k=rnd.choice(toxicity.STEMS))): 2.0 for _ in range(3 * toxicity.SOUGHT)}
    lexicon = toxicity.Lexicon(insults)
    words = [*insults, *toxicity.THREATS, "you", "not", "said", "calm", "ÉCOLE", "İstanbul", "ΣΑΣ", "x" + next(iter(insults)), "skill", "e\u0301", "7", "-", ".", "\n", ","]
    common = words[-13:]
    texts = [None, "", " "] + [rnd.choice(["", " ", "é", "x", "_"]) + rnd.choice([" ", "", "-", "’"]).join(rnd.choices(common if i % 3 else words, k=9)).upper() for i in range(3000)]
    left = list(toxicity.weighty_texts(pa.array(texts), lexicon))
    assert [toxicity.features(t, lexicon) for t in left] == [toxicity.features(t or "", lexicon) for t in texts]
    assert left[:3] == ["", "", ""] and sum(t == "" for t in left) > 500
    assert list(toxicity.weighty_texts(pa.array(["Calm words, not many.", "You IDIOT", "they kill you", "a skill"]), toxicity.Lexicon({"idiot": 2.0}))) == ["", "you idiot", "they kill you", ""]
    assert list(toxicity.weighty_texts(pa.array([], pa.string()), lexicon)) == []
