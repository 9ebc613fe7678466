import re

from pyspark.sql import functions as F

from quarry.llm import jobs, surrogates
from quarry.llm.surrogates import replace_personal_data

# All addresses, numbers, keys and names below are made up for these tests.
EMAIL = "Jo.Doe7@mail.example.org"
ROWS = [
    (1, f"Write to {EMAIL}, or {EMAIL.lower()}; call +1 (743) 555-3824."),
    (2, f"{EMAIL} paid with 4111 1111 1111 1111 from 10.20.30.40. token = \"{'0a' * 20}\""),
    (3, "Mrs. Anna Smith met Herr Braun and Госпожа Петрова. Mrs. Anna Smith left."),
    (4, "Nothing here, version 2.0 of 2024, 12 men."),
    (5, None),
    (5, ""),
    (None, "1.2.3.4"),
    (6, "word " * 50_000 + "9.8.7.6"),
]


def replaced(spark, documents, rows=ROWS, key="k"):
    return [(r.doc_id, r.text, r.n_entities) for r in replace_personal_data(documents(rows), key).orderBy("doc_id", "text").collect()]


def test_forms_and_coreference(spark, documents):
    found = {i: (t, n) for i, t, n in replaced(spark, documents) if i not in (5, None)}
    one = re.fullmatch(r"Write to (\S+@\S+\.example\.com), or (\S+); call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[1][0])
    assert one and one[1].lower() == one[2].lower() and found[1][1] == 3
    two = re.fullmatch(r'(\S+) paid with (\d{4} \d{4} \d{4} \d{4}) from (\d+\.\d+\.\d+\.\d+)\. token = "([0-9a-f]{40})"', found[2][0])
    assert two and two[1] == one[1]
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(two[2].replace(" ", "")))).first()[0]
    three = re.fullmatch(r"Mrs\. (\w+ \w+) met Herr (\w+) and Госпожа ([А-я]+а)\. Mrs\. (\w+ \w+) left\.", found[3][0])
    assert three and three[1] == three[4] and three[1].split()[0] in surrogates.FIRST_NAMES["latin", "female"]
    assert found[4] == (ROWS[3][1], 0) and found[6][1] == 1
    everything = " ".join(t for t, _ in found.values())
    assert not any(x in everything for x in (EMAIL, "555-3824", "4111 1111", "10.20.30.40", "0a0a", "Smith", "Петрова", "9.8.7.6"))
    assert replaced(spark, documents) == replaced(spark, documents) != replaced(spark, documents, key="other")


def test_phone_numbers(spark, documents):
    numbers = """+49 170 1234567|+49 (0)30 1234-5678|+33 6 12 34 56 78|06 12 34 56 78|06.12.34.56.78|030 12345678|(030) 12345678|0170/1234567
        |0034 612 345 678|612 34 56 78|612345678|+34612345678|+15551234567|5551234567|(555) 123-4567|+1 (555) 123-4567"""
    numbers = [n.strip() for n in numbers.split("|")]
    others = ["01.02.2024", "01.02.2024-05.03.2024", "2024-01-02", "0.12345678", "3.0512345678", "1700000000", "version 1.10.20.30.40", "12345678901234567890"]
    found = replaced(spark, documents, [(i, f"at {n}, or") for i, n in enumerate(numbers + others)])
    for (_, text, n), old in zip(found, numbers):
        assert n == 1 and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"at {old}, or") and old not in text, old
        assert text[3:].startswith(re.match(r"\+1|\+\d\d|00\d\d|\(?0|", old)[0]), old
    assert [(t, n) for _, t, n in found[len(numbers) :]] == [(f"at {o}, or", 0) for o in others]
    (_, text, n), = replaced(spark, documents, [(1, "4111 1111 1111 1111 and 10.20.30.40")])
    assert n == 2 and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4} and \d+\.\d+\.\d+\.\d+", text)


def test_names_repeated_without_title(spark, documents):
    rows = [
        (1, "Anna Smith rang. Mrs. Anna Smith called. Anna Smith left Anna Smithson. Dr. Anna Smith's dog"),
        (2, "Prof. Dr. Max Braun and Mr. Max Braun; Max Braun. Herr Dr. Otto, Otto, Ottoman"),
        (3, "Dr. Eve Stone, M. Dupont, Sra. Ruiz"),
        (4, "Anna Smith"),
    ]
    one, two, three, four = replaced(spark, documents, rows)
    name = r"(\w+ \w+)"
    found = re.fullmatch(rf"{name} rang\. Mrs\. {name} called\. {name} left Anna Smithson\. Dr\. {name}'s dog", one[1])
    assert found and len(set(found.groups())) == 1 and found[1] != "Anna Smith" and one[2] == 4
    found = re.fullmatch(rf"Prof\. Dr\. {name} and Mr\. {name}; {name}\. Herr Dr\. (\w+), (\w+), Ottoman", two[1])
    assert found and len(set(found.groups()[:3])) == 1 and found[4] == found[5] != "Otto" and two[2] == 5
    assert found[1].split()[0] in surrogates.FIRST_NAMES["latin", "male"]
    assert re.fullmatch(rf"Dr\. {name}, M\. \w+, Sra\. \w+", three[1]) and not re.search("Eve|Stone|Dupont|Ruiz", three[1])
    assert four[1:] == ("Anna Smith", 0)


def test_null_and_empty_texts(spark, documents):
    found = replaced(spark, documents)
    assert (5, None, 0) in found and (5, "", 0) in found
    assert replaced(spark, documents, ROWS[:0]) == []


def test_distinct_entities_stay_distinct(spark, documents):
    names = [f"Mr. {a}{b} {c}{a}" for a in "ABCDEFGHIJ" for b in ("ob", "im", "an") for c in ("Ka", "Lo", "Mi", "Nu", "Ol", "Pe", "Qu", "Ri", "Su", "Ta")]
    names = [re.sub(r" (\w\w)(\w)$", lambda m: f" {m[1]}{m[2].lower()}n", n) for n in names]
    found = replaced(spark, documents, [(i, f"{n} spoke") for i, n in enumerate(names)])
    assert len({t for _, t, _ in found}) == len(set(names))
    assert not {t for _, t, _ in found} & {f"{n} spoke" for n in names}


def test_stored_documents(spark, sf001, stored_documents):
    found = {r.doc_id: r for r in jobs.texts_with_surrogates(spark, sf001).collect()}
    private = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) 555-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\b[0-9a-fA-F]{40}\b")
    mapping = {}
    for i, text in stored_documents:
        old, new = private.findall(text or ""), private.findall(re.sub(r"\+1 \(\d{3}\) \d{3}-", lambda m: m[0][:9] + "555-", found[i].text or ""))
        assert len(old) == len(new) == found[i].n_entities
        assert private.split(text or "") == private.split(re.sub(r"(\+1 \(\d{3}\) )\d{3}-", r"\g<1>555-", found[i].text or ""))
        for a, b in zip(old, new):
            assert "555-" in a or (a != b and mapping.setdefault(a.lower(), b.lower()) == b.lower())
    assert len(set(mapping.values())) == len(mapping) > 20


def test_names_with_initials_particles_and_three_parts(spark, documents):
    names = ["J. Smith", "van der Berg", "Juan Carlos Lopez", "J. R. R. Tolkien", "Maria de la Cruz"]
    found = replaced(spark, documents, [(i, f"then Mrs. {name} left; {name} rang") for i, name in enumerate(names)])
    for (_, text, n), name in zip(found, names):
        new = re.fullmatch(r"then Mrs\. (.+) left; (.+) rang", text)
        assert n == 2 and new[1] == new[2] and not set(re.findall(r"\w{2,}", name)) & set(text.split()), text


def test_account_numbers_addresses_and_keys(spark, documents):
    values = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "2001:db8:85a3:0:0:8a2e:370:7334", "2001:db8::8a2e:370", "123-45-6789"]
    values += ["AKIA" + "Q7ZX" * 4, "ghp_" + "a1B2" * 9]
    found = replaced(spark, documents, [(i, f"it is {value}, or") for i, value in enumerate(values)])
    for (_, text, n), old in zip(found, values):
        assert n == 1 and old not in text and len(text) == len(f"it is {old}, or"), text
        assert re.sub(r"\w", "x", text) == re.sub(r"\w", "x", f"it is {old}, or")
    others = ["at 12:30:45, or", "a ratio of 16:9:4", "CODE 1234", "10-12-2024"]
    assert [(t, n) for _, t, n in replaced(spark, documents, list(enumerate(others)))] == [(o, 0) for o in others]


def test_long_repetitions(spark, documents):
    rows = [(1, "Don " * 100_000), (2, "x@" + "a." * 100_000 + "com"), (3, "Mr. A" + "a" * 100_000), (4, "1." * 100_000), (5, "Mr. " + "J. " * 50_000)]
    assert len(replaced(spark, documents, rows)) == 5
