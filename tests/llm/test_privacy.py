import re

from ledgerlens.llm import privacy
from text_rows import docs, nothing

KEY = b"a key made up for the tests"
#: Personal data and secrets invented for the tests.
TEXT = "Mr. John Smith, john.smith7@mail.example.com, +1 (743) 555-3824, 13.149.130.89, card 4111 1111 1111 1111, token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff."


def test_every_kind_is_replaced_in_its_format():
    changed, found = privacy.replaced(TEXT, KEY)
    assert [e["kind"] for e in found] == ["name", "email", "phone", "ip", "card", "secret"]
    for original in ("John", "Smith", "john.smith7", "555-3824", "13.149.130.89", "4111 1111", "24be64"):
        assert original not in changed
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+ [A-Z][a-z]{4}, [a-z]{4}\.[a-z]{5}\d@mail\.example\.com, \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+, card (\d{4} ){3}\d{4}, token [0-9a-f]{40}\.", changed)
    assert changed.split()[1].lower() in privacy.FIRST_NAMES[1]
    assert privacy.passes_check_digit(re.search(r"card ([\d ]+)", changed).group(1).replace(" ", ""))


def test_hex_secrets_are_replaced_in_either_case(spark):
    # A token made up for the test.
    token = "7c19a0be5d2f48c3916e0b7ad4f25c8831e6fa90"
    changed, found = privacy.replaced(f'TOKEN = "{token.upper()}" or {token}', KEY)
    upper, lower = re.fullmatch(r'TOKEN = "([0-9A-F]{40})" or ([0-9a-f]{40})', changed).groups()
    assert [e["kind"] for e in found] == ["secret", "secret"]
    assert upper.lower() == lower != token
    assert privacy.collisions(spark.createDataFrame([(token,), (token.upper(),)], "text string"), KEY).isEmpty()


def test_one_person_keeps_one_surrogate():
    first, _ = privacy.replaced("Mr. John Smith and Mrs Smith, +1 (743) 555-3824 or 743-555-3824", KEY)
    names, numbers = first.split(", ")
    assert names.split()[2] == names.split()[-1]
    assert re.sub(r"\D", "", numbers.split(" or ")[0])[1:] == re.sub(r"\D", "", numbers.split(" or ")[1])


def test_names_are_found_without_titles_and_in_later_mentions(spark):
    # People made up for the test.
    text = "Mr. John Smith came. Smith said that Anna Maria Keller-Braun and Dr Weber left. Keller and Weber agree. Г-н Сидоров и Иван Петрович Орлов ушли, Орлов первым."
    changed, found = privacy.replaced(text, KEY)
    assert not re.search("John|Smith|Anna|Maria K|Keller|Braun|Weber|Сидоров|Иван|Петрович|Орлов", changed)
    assert {e["kind"] for e in found} == {"name"} and len(found) == 9
    old, new = (re.findall(r"\w+", t) for t in (text, changed))
    assert len(set(zip(old, new))) == len(set(old)) == len(set(new))
    assert [b for a, b in zip(old, new) if a[0].islower()] == [a for a in old if a[0].islower()]
    assert privacy.collisions(spark.createDataFrame([(text,)], "text string"), KEY).isEmpty()


def test_permutation_is_one_to_one_without_fixed_points():
    for sizes in ((1, 2), (3, 5), (10, 100), (26, 1)):
        n = sizes[0] * sizes[1]
        image = [privacy.permuted(k, sizes, KEY, "t") for k in range(n)]
        assert sorted(image) == list(range(n)) and all(k != v for k, v in enumerate(image))


def test_plain_text_stays(spark, docs, nothing):
    plain = "On 2024-01-02 at 12:30 they sold 12 000 000 units, version 1.2.3, for 1234 5678."
    assert privacy.replaced(plain, KEY) == (plain, [])
    rows = privacy.replace_private(docs.selectExpr("*", "1 as entities"), KEY)
    assert rows.columns == ["doc_id", "text", "source", "entities"]
    assert sorted(map(str, rows.drop("entities").collect())) == sorted(map(str, docs.collect()))
    assert privacy.replace_private(nothing, KEY).collect() == []


def test_no_collisions(spark):
    rows = spark.createDataFrame([(f"write to user{k}@mail.example.com or 10.0.{k % 250}.{k // 250}",) for k in range(2000)], "text string")
    assert privacy.collisions(rows, KEY).isEmpty()


def test_leading_zeros_make_no_other_address(spark):
    rows = spark.createDataFrame([("from 10.0.0.1",), ("from 10.0.0.01",)], "text string")
    assert privacy.collisions(rows, KEY).isEmpty()
