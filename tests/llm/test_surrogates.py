"""Surrogates on personal data that is made up for the tests."""

import random

import regex as re

from ordersmith.llm.jobs import replace_personal_data
from ordersmith.llm.surrogates import PATTERNS

MADE_UP = {
    "email": "jo.doe+1@mail.example.com",
    "phone": "+1 (743) 555-3824",
    "card": "4539578763621486",
    "ip": "10.200.3.44",
    "secret": "04dbebab91ab85687d33eeaaf9ac699e1188f962",
    "upper secret": "04DBEBAB91AB85687D33EEAAF9AC699E1188F962",
    "name": "Mrs Jane Miller",
    "russian": "г-н Пётр Иванов",
}


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def replaced(docs, **options):
    return {r["doc_id"]: (r["text"], r["n_entities"]) for r in replace_personal_data(docs, **options).collect()}


def test_values_keep_their_kind(documents):
    got = replaced(documents([f"before {v} behind" for v in MADE_UP.values()]))
    new = {k: got[i][0].removeprefix("before ").removesuffix(" behind") for i, k in enumerate(MADE_UP)}
    assert all(got[i][1] == 1 and new[k] != v for i, (k, v) in enumerate(MADE_UP.items()))
    for kind in ("email", "phone", "card", "ip", "secret", "name"):
        assert re.fullmatch(PATTERNS[kind], new[kind])
    assert re.sub(r"\d", "9", new["phone"]) == "+9 (999) 999-9999" and new["phone"].startswith("+1 ")
    assert len(new["card"]) == 16 and luhn(new["card"]) == luhn(MADE_UP["card"])
    assert new["upper secret"] == new["secret"].upper()
    assert new["name"].startswith("Mrs ") and re.fullmatch(r"г-н [А-Я][а-я]+(-[А-Я][а-я]+)* [А-Я][а-я]+(-[А-Я][а-я]+)*", new["russian"])


def test_same_entity_same_surrogate_and_no_two_share_one(documents):
    rng = random.Random(11)
    ips = [".".join(str(rng.randrange(256)) for _ in range(4)) for _ in range(500)]
    ips = sorted(set(ips))
    got = replaced(documents([f"{ip}, and again {ip}" for ip in ips]))
    pairs = [got[i][0].split(", and again ") for i in range(len(ips))]
    assert all(a == b for a, b in pairs) and len({a for a, _ in pairs}) == len(ips)


def test_common_spellings_are_found(documents):
    # All numbers and secrets are made up for the test.
    texts = ["(415) 555-2671", "415-555-2671", "1 415.555.2671", "8 (495) 123-45-67", "030 12345678", "+33 6 12 34 56 78", "06.12.34.56.78"]
    texts += ["4539 5787 6362 1486", "4539-5787-6362-1486", "4539578763621486", "0a" * 100, "7F" * 5000]
    got = replaced(documents([f"before {t} behind" for t in texts]))
    new = [got[i][0].removeprefix("before ").removesuffix(" behind") for i in range(len(texts))]
    assert all(got[i][1] == 1 and new[i] != t and len(new[i]) == len(t) for i, t in enumerate(texts))
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(new[:10], texts))
    assert new[7].replace(" ", "") == new[8].replace("-", "") == new[9] and luhn(new[9]) == 0
    others = ["4539 5787 6362 1487", "2001 2002 2003 2004", "05-03-2021 14:30", "05.03.2021 14:30", "2021-03-05 12:00:00", "12 (2010) 123-145"]
    assert replaced(documents(others)) == {i: (t, 0) for i, t in enumerate(others)}


def test_people_of_one_family_name_stay_apart(documents):
    given = [f"{a}{b}" for a in ("Jan", "Mar", "El", "Ros", "Tam") for b in ("a", "ia", "ine", "ette", "ora", "is")]
    people = [f"{title} {name} {family}" for name in given for title, family in (("Mrs", "Miller"), ("г-жа", "Иванова"))]
    got = replaced(documents([*people, "Mrs Miller"]))
    new = [got[i][0] for i in range(len(people))]
    assert len(set(new)) == len(people) and all(re.fullmatch(PATTERNS["name"], n) for n in new)
    assert {n.split()[-1] for n in new if n.startswith("Mrs")} == {got[len(people)][0].split()[-1]}


def test_later_mentions_of_a_name(documents):
    # The people are made up for the test.
    texts = ["Mrs Jane Miller came. Jane Miller left, and Jane Miller's dog too.", "Jane Miller", "Mr Tom O'Hara met Jane Miller-Smith and Tom O'Hara.", "Mrs Jane Miller's"]
    got = replaced(documents(texts))
    name = re.fullmatch(r"Mrs (\S+ \S+) came\. (\S+ \S+) left, and (\S+ \S+)'s dog too\.", got[0][0]).groups()
    assert got[0][1] == 3 and len(set(name)) == 1 and name[0] != "Jane Miller"
    assert re.fullmatch(r"[A-Z][a-z]+(-([a-z]{2}){4}){2} ([a-z]{2}){4}-([a-z]{2}){4}", name[0], re.I)
    assert got[1] == (texts[1], 0) and got[3][0] == f"Mrs {name[0]}'s"
    other = re.fullmatch(r"Mr (\S+ \S+) met Jane Miller-Smith and (\S+ \S+)\.", got[2][0]).groups()
    assert other[0] == other[1] != "Tom O'Hara"


def test_spellings_of_one_value(documents):
    # The addresses and numbers are made up for the test.
    texts = ["Jo.Doe@mail.com", "jo.doe@mail.com", "+1 743 555 3824", "+17435553824", "+353 1 234 5678", "+35312345678"]
    got = replaced(documents(texts))
    new = [got[i][0] for i in range(len(texts))]
    assert new[0] == new[1] and new[2].startswith("+1 ") and new[4].startswith("+353 ")
    assert new[2].replace(" ", "") == new[3] != texts[3] and new[4].replace(" ", "") == new[5] != texts[5]


def test_clean_and_odd_texts_stay(documents):
    texts = [None, "", "plain words", "version 2.0.1 of 1999", "a@b", "1.2.3.4.5", "long text " * 30_000]
    docs = documents(texts).selectExpr("*", "'clash' AS n_entities")
    assert replaced(docs) == {i: (t, 0) for i, t in enumerate(texts)}


def test_other_keys_and_no_documents(documents):
    docs = documents([MADE_UP["email"]])
    assert replaced(docs, key="a") != replaced(docs, key="b")
    assert replaced(documents([])) == {}
