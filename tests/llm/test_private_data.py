"""All personal data and credentials here are made up for the tests."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from rigsight.llm import surrogates
from rigsight.llm.secret_findings import find_candidates, judge_findings, secret_findings_job, seed_labels
from rigsight.llm.surrogates import ENTITY, replace_personal_data, surrogate_table

SCHEMA = "doc_id long, text string, n_replaced string, text_key string"


def test_surrogates_keep_format_and_coreference(spark):
    rows = [
        (1, "Call +1 (319) 555-5132 or (319) 555-5132, mail Ann.Lee@mail7.example.com now", "x", "y"),
        (2, "ann.lee@mail7.example.com from 74.42.69.78 paid with 4876 1792 6753 9117.", None, None),
        (3, "card 4876179267539117, Mrs. Clara Bell met Mr John Smith and госпожа Анна Петрова", None, None),
        (4, None, None, None), (5, "", None, None), (None, "Mr John Smith, 1.2.3.4.5 and version 2.0", None, None), (2, None, None, None),
        (7, "a.b@c.example", None, None), (7, "a.b@c.example", None, None), (8, "x" * 200_000 + " a.b@c.example", None, None),
        (9, "DE89 3704 0044 0532 0130 00 and 123-45-6789", None, None),
    ]
    got = replace_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    text = {(r.doc_id, r.n_replaced): r.text for r in got}
    first, second, third, bare = text[1, 3], text[2, 3], text[3, 4], text[None, 1]
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \(3\d\d\) \d{3}-\d{4}, mail \S+@example.org now", first)
    assert first.split()[-2] == second.split()[0]  # one address, two spellings
    assert re.search(r"\d{4} \d{4} \d{4} \d{4}\.$", second)[0][:-1].replace(" ", "") == third.split()[1][:-1]
    assert re.search(r"Mr (\S+ \S+) and", third)[1] == re.match(r"Mr ([^,]+),", bare)[1]
    assert re.search(r"Mrs\. [A-Z]\S+ [A-Z]\S+ met", third) and re.search("госпожа [А-Я][а-я]+ [А-Я]", third)
    assert bare.endswith(", 1.2.3.4.5 and version 2.0")
    assert text[4, 0] is None and text[2, 0] is None and text[5, 0] == ""
    assert text[8, 1].split()[1] == text[7, 1]
    assert re.fullmatch(r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d and 1\d\d-\d\d-\d{4}", text[9, 2])
    joined = " ".join(r.text or "" for r in got)
    assert not any(old in joined for old in ("5132", "ann.lee", "74.42.69.78", "Smith", "Bell", "Петрова", "a.b@c", "3704"))


@pytest.mark.parametrize("sent", [0, 500_000])
def test_mentions_of_one_person_share_a_surrogate(spark, monkeypatch, sent):
    monkeypatch.setattr(surrogates, "SENT_KEYS", sent)
    rows = [
        (1, "Mr John Smith called. John Smith left. Mr Smith returned, and Smith's car too. Smithson and Brown-Smith stayed."),
        (2, "Mr. John Smith met Mrs Smith and Prof. Dr. Anna Weber-Lang; later Weber-Lang and Dr Smith wrote to j.Smith@mail.example."),
        (3, "Mme Dubois, M. Leroy et le professeur Ivan Petit. Petit et Dubois."), (4, "Smith and John Smith have no title here."),
        (5, "Dr John Smith"),
    ]
    text = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = re.fullmatch(r"Mr (\S+) (\S+) called\. (\S+) (\S+) left\. Mr (\S+) returned, and (\S+)'s car too\. Smithson and Brown-Smith stayed\.",
                         text[1]).groups()
    given, surname = first[:2]
    assert first == (given, surname, given, surname, surname, surname) and "Smith" not in surname
    second = re.fullmatch(r"Mr\. (\S+) (\S+) met Mrs (\S+) and Prof\. Dr\. (\S+) (\S+); later (\S+) and Dr (\S+) wrote to \S+@example\.org\.", text[2]).groups()
    assert second[:2] == (given, surname) and second[6] == surname != second[2] and second[4] == second[5] != "Weber-Lang"
    third = re.fullmatch(r"Mme (\S+), M\. (\S+) et le professeur (\S+) (\S+)\. (\S+) et (\S+)\.", text[3]).groups()
    assert third[3] == third[4] and third[0] == third[5] and not {"Dubois", "Leroy", "Petit"} & {*third}
    assert text[4] == rows[3][1] and text[5] == f"Dr {given} {surname}"


def account_rest(account):
    return int("".join(str(int(s, 36)) for s in account[4:] + account[:4])) % 97


def card_sum(digits):
    return sum(int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d)))) for n, d in enumerate(reversed(digits))) % 10


def test_numbers_keep_their_shape_and_check_digits(spark):
    rows = [(1, "GB82 WEST 1234 5698 7654 32"), (2, "FR14 2004 1010 0505 0001 3M02 606"), (3, "GB11 WEST 1234 5698 7654 32"),
            (4, "4111 1111 1111 1111"), (5, "5500-0000-0000-0004"), (6, "4111 1111 1111 1112")]
    text = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, old in rows:
        assert re.sub("[A-Z]", "A", re.sub(r"\d", "0", text[number])) == re.sub("[A-Z]", "A", re.sub(r"\d", "0", old)) and text[number] != old
    assert [text[n][:2] for n in (1, 2, 3)] == ["GB", "FR", "GB"]
    assert account_rest(text[1].replace(" ", "")) == account_rest(text[2].replace(" ", "")) == 1
    assert card_sum(text[4].replace(" ", "")) == card_sum(text[5].replace("-", "")) == 0


def test_initials_and_long_names(spark):
    rows = [(1, "Mr J. Smith and Mr Smith."), (2, "Ms Mary-Ann O’Neil Jones met Dr J.R. Brown; Jones and Mary-Ann O’Neil left, O’Neil too."), (3, "Dr John F. Kent")]
    text = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    initial, surname, again = re.fullmatch(r"Mr (\S+) (\S+) and Mr (\S+)\.", text[1]).groups()
    assert re.fullmatch(r"[A-Z]\.", initial) and surname == again != "Smith"
    given, surname, _, other, third, *both, last = re.fullmatch(
        r"Ms (\S+) (\S+) met Dr (\S+) (\S+); (\S+) and (\S+) (\S+) left, (\S+) too\.", text[2]).groups()
    assert third == last == surname and both == [given, surname] and not {"Jones", "O’Neil", "Brown", "Mary-Ann"} & {given, surname, other}
    assert re.fullmatch(r"Dr [A-Z][a-z]+ [A-Z]\S+", text[3]) and "Kent" not in text[3]


def test_colliding_surrogates_are_drawn_again(spark):
    entities = spark.range(250).selectExpr("'number' AS kind", "concat('+1', lpad(id, 3, '0')) AS normal")
    rows = surrogate_table(entities).collect()
    assert len({r.normal for r in rows}) == len({r.surrogate for r in rows}) == 250
    assert not {r.normal for r in rows} & {r.surrogate for r in rows}


def test_documents_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = replace_personal_data(docs)
    assert got.columns == [*docs.columns, "n_replaced"]
    before = {r.doc_id: r.text for r in docs.collect()}
    changed = 0
    for row in got.collect():
        old = before.pop(row.doc_id)
        if row.n_replaced:
            changed += 1
            for email in re.findall(r"\S+@\S+\.com", old):
                assert email not in row.text
        else:
            assert row.text == old
    assert changed > 20 and not before
    assert replace_personal_data(docs.limit(0)).count() == 0
    assert "@" in ENTITY


def test_secrets_are_told_from_other_strings(spark):
    key, digest = "AKIA" + "QCN5VJTUYMSSXKC6", "0641917ea4e9feb9cda83477b57ac2654884f485"
    words = "the cat sat on the mat and "
    rows = [(n, f"{words}password={n}da6a7d4f67f2203{n} {words} commit {digest[n % 9:]} {words} {4876179267539117 + n} {words}", "web", None)
            for n in range(60)]
    rows += [(100 + n, f"{words} {key[:-2]}{n:02} {words} page_index_version_{n}_section {words}", "web", None) for n in range(30)]
    rows += [(200, None, None, None), (201, "", "x", "y"), (None, f'token = "{digest}"', None, None), (202, "a1" * 50_000, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, candidate string")
    findings = find_candidates(docs, "source")
    got = judge_findings(findings, seed_labels(findings.where("doc_id % 2 = 0"))).where("doc_id % 2 = 1 OR doc_id IS NULL").collect()
    assert len(got) == 30 * 3 + 15 * 2 + 1
    for row in got:
        real = row.candidate.startswith("AKIA") or "password" in row.candidate or row.before.endswith(("password=", 'token = "'))
        assert row.is_secret == real, row
    assert judge_findings(findings.limit(0), seed_labels(findings.limit(0))).count() == 0


def test_forest_beats_its_labels_on_new_findings(spark):
    """Placeholders that recur teach what words look like; new ones, and secrets that nothing assigns, are then judged by that."""
    rng = random.Random(5)
    words = "river garden winter silver window marble forest candle bridge meadow copper harbour".split()

    def secret():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=22)) + "7"

    def placeholder():
        return "_".join(rng.sample(words, 3)) + "_1"

    def prose():
        return " ".join(rng.choices(words, k=12))

    known = [placeholder() for _ in range(12)]
    learned = [f"{prose()} password={secret()} {prose()}" for _ in range(80)]
    learned += [f"{prose()} password={value} {prose()}" for value in known for _ in range(8)]
    fresh = [(f"{prose()} password={secret()} {prose()}", True) for _ in range(20)]
    fresh += [(f"{prose()} the password is {secret()} {prose()}", True) for _ in range(20)]
    fresh += [(f"{prose()} password={placeholder()} {prose()}", False) for _ in range(40)]
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(learned + [text for text, _ in fresh])], "doc_id long, text string")
    findings = seed_labels(find_candidates(docs)).cache()
    held = F.col("doc_id") >= len(learned)
    got = judge_findings(findings.where(held), findings.where(~held)).collect()
    assert len(got) == len(fresh)
    truth = {len(learned) + n: real for n, (_, real) in enumerate(fresh)}

    def precision_and_recall(said):
        right = sum(truth[doc] for doc in said)
        return right / len(said), right / 40

    forest = precision_and_recall([r.doc_id for r in got if r.is_secret])
    rule = precision_and_recall([r.doc_id for r in got if r.label == 1])
    assert min(forest) >= 0.9 and forest[0] > rule[0] and forest[1] > rule[1], (forest, rule)


def test_every_assigned_value_is_a_candidate(spark):
    key = "Qz7/" * 30_000
    texts = {
        "password=hunter2secret, then": "hunter2secret", 'the "Password" : "correct horse battery staple" is': "correct horse battery staple",
        "DB_PASSWORD   = p@s$w;rd!x#9(k next": "p@s$w;rd!x#9(k", "?token=ab.c&user=me": "ab.c", f"one line {key}== here": key + "==",
        f"secret: '{key}~{key}'": f"{key}~{key}", "pwd=x": "x", "the password is not here": None, '{"auth":"a\\"b","n":1}': 'a\\"b',
    }
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    rows = find_candidates(docs).collect()
    assert {r.doc_id: r.candidate for r in rows} == {n: found for n, found in enumerate(texts.values()) if found}
    assert len(rows) == 8 and all(r.assigned and r.after_credential_word for r in rows if r.doc_id != 4)


def test_findings_of_a_table(spark, sf0001):
    rows = secret_findings_job(spark, sf0001).toPandas()
    assert rows[rows.candidate.str.startswith("AKIA")].is_secret.all() and not rows[rows.candidate.str.isdigit()].is_secret.any()
