"""Statistical tests of whether a token was drawn at random from an encoding's alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise
from statistics import fmean

_SMALL = string.ascii_lowercase
_CAPITAL = string.ascii_uppercase
_DIGITS = string.digits

# Key encodings, smallest alphabet first, each given as a tuple of character classes.
ENCODINGS = {
    "decimal": (_DIGITS,),
    "base16": (_DIGITS, "abcdef"),
    "base16_upper": (_DIGITS, "ABCDEF"),
    "base32": (_CAPITAL, "234567"),
    "base36": (_DIGITS, _SMALL),
    "base36_upper": (_DIGITS, _CAPITAL),
    "base62": (_DIGITS, _CAPITAL, _SMALL),
    "base64": (_CAPITAL, _SMALL, _DIGITS + "+/"),
    "base64url": (_CAPITAL, _SMALL, _DIGITS + "-_"),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}
_EFFECTIVE_TESTS = 3


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Letter-only tokens are treated as base62, where a lack of digits and case changes counts against
    randomness. No key format uses only letters, and words would pass too easily with a smaller
    alphabet.
    """
    if token.isalpha():
        return "base62"
    characters = set(token)
    return next(
        (name for name, alphabet in _ALPHABETS.items() if characters <= alphabet), None
    )


def max_entropy_bits(token: str, encoding: str) -> float:
    """Return the entropy in bits of a random token with this length and encoding."""
    return len(token) * math.log2(len(_ALPHABETS[encoding]))


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that the token is uniformly random.

    Applies chi-squared tests to the characters and their classes, a runs test to the classes, and a
    serial correlation test. The results are combined by Fisher's method, with Brown's correction
    for dependence: in simulation, the four are equivalent to about three independent tests.
    """
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    if len(classes) == 1:
        classes = (alphabet[: len(alphabet) // 2], alphabet[len(alphabet) // 2 :])
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    value_to_class = [class_id for class_id, chars in enumerate(classes) for _ in chars]
    values = list(map(alphabet.index, token))
    class_ids = [value_to_class[value] for value in values]
    p_values = [
        _chi_squared_test(values, [1 / len(alphabet)] * len(alphabet)),
        _chi_squared_test(class_ids, class_probs),
        _runs_test(class_ids, class_probs),
        _serial_correlation_test(values, len(alphabet)),
    ]
    statistic = -_EFFECTIVE_TESTS * fmean(math.log(max(p, 1e-300)) for p in p_values)
    terms = (statistic**n / math.factorial(n) for n in range(_EFFECTIVE_TESTS))
    return min(math.exp(-statistic) * sum(terms), 1.0)


def _chi_squared_test(values: list[int], probs: list[float]) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    n, dof = len(values), len(probs) - 1
    squares = sum(
        count * count / probs[value] for value, count in Counter(values).items()
    )
    statistic = max(squares / n - n, 0)
    variance = 2 / (9 * dof)
    return (
        math.erfc(((statistic / dof) ** (1 / 3) - 1 + variance) / (2 * variance) ** 0.5)
        / 2
    )


def _runs_test(class_ids: list[int], probs: list[float]) -> float:
    """Return the two-sided p-value of a runs test, based on the number of equal adjacent pairs."""
    num_pairs = len(class_ids) - 1
    p_pair, p_triple = (sum(p**n for p in probs) for n in (2, 3))
    variance = num_pairs * p_pair * (1 - p_pair) + 2 * (num_pairs - 1) * (
        p_triple - p_pair**2
    )
    num_equal = sum(a == b for a, b in pairwise(class_ids))
    return math.erfc(abs(num_equal - num_pairs * p_pair) / (2 * variance) ** 0.5)


def _serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return math.erfc(abs(products / variance) / (2 * (len(values) - 1)) ** 0.5)
