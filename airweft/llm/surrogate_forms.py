"""Spark SQL expressions that generate a surrogate for an entity and format it like a given mention."""

from airweft.llm.entities import FEMALE_NAMES, MALE_NAMES

DIGITS, HEX_LETTERS = "0123456789", "abcdef"
ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz",
    "Cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
}
# Code points of the basic letters, common characters or open syllables of additional scripts.
CODE_POINTS = {
    "Armenian": range(0x0561, 0x0587),
    "Hebrew": range(0x05D0, 0x05EB),
    "Arabic": (*range(0x0627, 0x063B), *range(0x0641, 0x064B)),
    "Devanagari": range(0x0915, 0x093A),
    "Thai": range(0x0E01, 0x0E2F),
    "Hiragana": range(0x3042, 0x3094),
    "Katakana": range(0x30A2, 0x30F4),
    "Han": range(0x4E00, 0x5200),
    "Hangul": range(0xAC00, 0xD7A4, 28),
}
ALPHABETS |= {
    script: "".join(map(chr, code_points))
    for script, code_points in CODE_POINTS.items()
}

# Components of synthetic names: consonants, vowels and a suffix for each role.
NAME_PARTS = {
    "Latin": (
        "bdfgklmnprstvz",
        "aeiou",
        {"female": "na", "male": "rik", "family": "rton"},
    ),
    "Cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "лия", "male": "мир", "family": "нов"},
    ),
    "Greek": (
        "βγδζκλμνπρστ",
        "αειου",
        {"female": "νία", "male": "λης", "family": "νίδη"},
    ),
}
SYLLABLES = 3
LISTED_NAME_ATTEMPTS = 2


def generate_surrogate_candidate() -> str:
    """Generate a surrogate from the ``kind``, ``identity``, ``role``, ``seed`` and ``attempt`` columns.

    The ``extra`` column relaxes the format by that many characters or syllables, for entities
    whose format has no unused values left.
    """
    randomized = f"concat({_randomize_chars('identity')}, {_concat_repeated('extra', _random_char(DIGITS, '-i'))})"
    tld = r"regexp_extract(identity, r'\.[^.]+$', 0)"
    email_stem = _randomize_chars(f"left(identity, length(identity) - length({tld}))")
    octet = f"""CASE WHEN extra > 0 THEN {_random_index(256)} WHEN length(part) = 1 THEN 1 + {_random_index(9)}
        WHEN length(part) = 2 THEN 10 + {_random_index(90)} ELSE 100 + {_random_index(124)} END"""
    prefix_length = "CASE kind WHEN 'iban' THEN 2 WHEN 'card' THEN 1 ELSE coalesce(int(role), 0) END"
    trailing_digits = _concat_repeated(
        "instr(identity, ' ') - 2", _random_char(DIGITS, "'house', i")
    )
    house_number = (
        f"""concat({_random_char(DIGITS[1:], "'house'")}, {trailing_digits})"""
    )
    return f"""CASE kind
        WHEN 'name' THEN {_random_name()}
        WHEN 'street' THEN concat({house_number}, ' ', {_random_syllables("Latin")})
        WHEN 'ipv4' THEN concat_ws('.', transform(split(identity, '[.]'), (part, i) -> {octet}))
        WHEN 'email' THEN concat({_concat_repeated("extra", _random_char(DIGITS, "-i"))}, {email_stem}, {tld})
        ELSE concat(left(identity, {prefix_length}), substr({randomized}, {prefix_length} + 1)) END"""


def with_check_digits(candidate: str) -> str:
    """Set check digits so that a card number keeps the original Luhn remainder and an IBAN is valid."""
    payload = f"left({candidate}, length({candidate}) - 1)"
    luhn_digit = (
        f"pmod({_luhn_sum('identity')} - {_luhn_sum(f'concat({payload}, 0)')}, 10)"
    )
    rearranged = (
        f"split(concat(substr({candidate}, 5), left({candidate}, 2), '00'), '')"
    )
    mod97_step = (
        "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    )
    iban_digits = f"lpad(98 - aggregate({rearranged}, 0, {mod97_step}), 2, '0')"
    return f"""CASE kind WHEN 'card' THEN concat({payload}, {luhn_digit})
        WHEN 'iban' THEN overlay({candidate} PLACING {iban_digits} FROM 3) ELSE {candidate} END"""


def format_like_mention() -> str:
    """Format ``surrogate`` with the mention's ``lead`` and the separators and casing of its ``body``."""
    separators = r"split(body, r'[A-Z\d]')"
    with_separators = f"zip_with({separators}, split(surrogate, ''), (gap, c) -> concat_ws('', gap, c))"
    with_casing = """zip_with(split(surrogate, ''), split(body, ''),
        (c, was) -> if(was != lower(was), upper(c), c))"""
    is_russian_surname = f"endswith(surrogate, '{NAME_PARTS['Cyrillic'][2]['family']}')"
    feminine_suffix = f"if({is_russian_surname} AND lower(body) RLIKE '[ая]$', 'а', '')"
    name = f"concat(surrogate, {feminine_suffix})"
    return f"""concat(lead, CASE
        WHEN kind IN ('iban', 'card', 'ssn', 'phone') THEN array_join({with_separators}, '')
        WHEN kind IN ('email', 'ipv6', 'mac') THEN array_join({with_casing}, '')
        WHEN kind = 'street' THEN concat(initcap(surrogate), ' ', substring_index(body, ' ', -1))
        WHEN kind = 'name' THEN if(body = upper(body), upper({name}), initcap({name}))
        ELSE surrogate END)"""


def _random_index(n_choices: int, salt: str = "i") -> str:
    return f"int(pmod(xxhash64(seed, {salt}), {n_choices}))"


def _random_char(alphabet: str, salt: str = "i") -> str:
    return f"substr('{alphabet}', {_random_index(len(alphabet), salt)} + 1, 1)"


def _concat_repeated(count: str, element: str) -> str:
    return f"array_join(transform(array_repeat(0, {count}), (nothing, i) -> {element}), '')"


def _randomize_chars(text: str) -> str:
    """Randomize each digit and letter within its alphabet and case, leaving other characters as is."""
    script_cases = " ".join(
        rf"WHEN c RLIKE r'\p{{Is{script}}}' THEN {_random_char(alphabet)}"
        for script, alphabet in ALPHABETS.items()
    )
    letter = f"""CASE WHEN is_hex THEN {_random_char(HEX_LETTERS)} {script_cases}
        ELSE {_random_char(ALPHABETS["Latin"])} END"""
    character = rf"""CASE WHEN c BETWEEN '0' AND '9' THEN {_random_char(DIGITS)}
        WHEN c != lower(c) THEN upper({letter}) WHEN c RLIKE r'\p{{L}}' THEN {letter} ELSE c END"""
    return f"array_join(transform(split({text}, ''), (c, i) -> {character}), '')"


def _random_syllables(script: str) -> str:
    consonants, vowels, _ = NAME_PARTS[script]
    syllable = f"concat({_random_char(consonants)}, {_random_char(vowels, '-1 - i')})"
    return _concat_repeated(f"{SYLLABLES} + extra", syllable)


def _random_name() -> str:
    """Pick a listed given name of the same gender and script, or a synthetic name on later attempts.

    For scripts not in ``NAME_PARTS``, randomize the letters instead.
    """
    name_by_script = {}
    for script, (_, _, suffixes) in NAME_PARTS.items():
        suffix_cases = " ".join(
            f"WHEN '{role}' THEN '{suffix}'" for role, suffix in suffixes.items()
        )
        listed_name_cases = " ".join(
            f"WHEN role = '{role}' AND attempt < {LISTED_NAME_ATTEMPTS}"
            f" THEN {_random_choice([name for name in names if name[0].lower() in ALPHABETS[script]])}"
            for role, names in (("female", FEMALE_NAMES), ("male", MALE_NAMES))
        )
        synthetic_name = (
            f"concat({_random_syllables(script)}, CASE role {suffix_cases} END)"
        )
        name_by_script[script] = f"CASE {listed_name_cases} ELSE {synthetic_name} END"
    script_cases = (
        rf"WHEN identity RLIKE r'^\p{{Is{s}}}' THEN {name}"
        for s, name in name_by_script.items()
    )
    randomized = _randomize_chars("concat(identity, repeat(left(identity, 1), extra))")
    return f"CASE {' '.join(script_cases)} ELSE {randomized} END"


def _random_choice(names: list[str]) -> str:
    return f"split('{' '.join(names).lower()}', ' ')[{_random_index(len(names), '0')}]"


def _luhn_sum(number: str) -> str:
    term = "(digit, i) -> if(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5'))"
    return f"aggregate(transform(split(reverse({number}), ''), {term}), 0, (sum, t) -> sum + t)"
