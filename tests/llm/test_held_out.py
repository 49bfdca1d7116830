"""How the learned finders do on rows that they were not trained on.

All addresses, numbers and credentials here are made up for the test.
"""

import random

import pyarrow as pa

from vivero.llm import personal_data, secret_formats


def luhn_number(rng):
    digits = [4] + [rng.randrange(10) for _ in range(14)]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    return "".join(map(str, digits)) + str(-(doubled + sum(digits[1::2])) % 10)


def line(rng):
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9)))
    return rng.choice([
        f"write to {name}@{name[::-1]}.example for help",
        f"host {rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)} is down",
        f"paid with {luhn_number(rng)} at {name}",
        f"call +34 {number(3)} {number(3)} {number(3)} in the morning",
        f"{name} {rng.randrange(9)}.{rng.randrange(20)} came out in {rng.randint(1990, 2030)}",
        f"order {number(6)} of {name} has {rng.randrange(40)} lines",
    ])


def test_shape_field_on_unseen_lines(spark):
    rng = random.Random(8)
    known = spark.createDataFrame([("\n".join(line(rng) for _ in range(10)),) for _ in range(60)], "text string")
    field = personal_data.ShapeField.train(personal_data.labelled_lines(known))
    unseen = [line(rng) for _ in range(400)]
    found = {(i, *s) for i, spans in enumerate(personal_data.field_spans(field, pa.array(unseen))) for s in spans}
    right = {(i, *s) for i, text in enumerate(unseen) for s in personal_data.pattern_spans(text)}
    assert len(right) > 200
    assert len(found & right) >= 0.95 * len(right)
    assert len(found & right) >= 0.95 * len(found)


def test_automaton_on_unseen_credentials():
    rng = random.Random(9)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    credential = lambda: f"sk_{some('0123456789', 6)}_{some('ABCDEFGHJKLMNPQRSTUVWXYZ', 12)}"
    automaton = secret_formats.FormatAutomaton([credential() for _ in range(300)])
    accepted = lambda values: sum(automaton.score(v) >= automaton.least for v in values) / len(values)
    assert accepted([credential() for _ in range(300)]) >= 0.85
    plain = [f"{some('abcdefghij', 8)}-{some('abcdefghij', 6)}-{rng.randint(1990, 2030)}" for _ in range(300)]
    assert accepted(plain) <= 0.02
