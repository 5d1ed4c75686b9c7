"""Detection of personally identifiable information (PII) using Spark regular expressions.

A *mention* is a matched span of text. Its *entity* is its kind plus a canonical ``identity``, so
different formats of the same phone number or address resolve to the same entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

# Common given names, and titles that precede a name.
FEMALE_NAMES = """
    Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth
    Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
    Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Petra Priya Sarah Sophie Susan
    Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Γεωργία Ελένη Κατερίνα Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George
    Hans Jacques James Javier John Joseph José Juan Klaus Luis Matthew Michael Miguel Mohammed
    Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang
    Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей Γιάννης Γιώργος Δημήτρης Νίκος
""".split()
FEMALE_TITLES = "Mrs Ms Miss Madame Mme Frau Señora Sra Госпожа Κυρία".split()
MALE_TITLES = "Mr Sir Monsieur Herr Señor Sr Господин Κύριος".split()
NEUTRAL_TITLES = "Dr Prof".split()
ABBREVIATED_TITLES = "Mr Mrs Ms Mme Sr Sra Dr Prof".split()
# Self-introduction phrases that precede a name.
INTRODUCTION_PHRASES = (
    "my name is",
    "je m'appelle",
    "ich heiße",
    "mein name ist",
    "me llamo",
    "меня зовут",
)
# Particles that can precede a surname.
NAME_PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ten ter van von zu".split()
)
# Names that are also common words. They only match next to a word they were first detected with.
COMMON_WORD_NAMES = """
    April August Bill Black Brown Day Frank Grant Green Hope June King Long Love March Mark May Page
    Park Price Rose Small Summer White Will Young
""".split()
# Final letters that suggest a female given name.
FEMALE_GIVEN_NAME_SUFFIX = "[aeаяαη]$"
# English street suffixes and their abbreviations.
STREET_TYPES = {
    "Avenue": "Ave",
    "Boulevard": "Blvd",
    "Lane": "Ln",
    "Road": "Rd",
    "Square": "Sq",
    "Street": "St",
}

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}"
SECRET_KEYWORD = "(?i:token|secret|password|passwd|api[_-]?key)"
SECRET_ASSIGNMENT = rf"""(?:{SECRET_KEYWORD}["']? {{0,3}}[=:] {{0,3}}["']?|Bearer )"""
STREET_TYPE = "|".join([*STREET_TYPES, *STREET_TYPES.values()])
API_KEY_PREFIX = "AKIA|gh[pousr]_|[ps]k_(?:live|test)_|xox[abp]-"
JWT_PATTERN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
# A secret value is either quoted, or extends to the next whitespace and is not a plain word.
SECRET_VALUE = (
    r"""(?<=")[^"\n]{6,256}+(?="|$)|(?<=')[^'\n]{6,256}+(?='|$)"""
    r"""|(?=[\p{L}_+/-]{0,64}+[^\s\p{L}.,;:!?)"']|\S{0,64}\d)\S{5,}[^\s.,;:)"']"""
)

# Maps each kind to (mention pattern, pattern of the prefix to preserve). The first match wins.
IDENTIFIER_PATTERNS = {
    "email": (
        r"[\p{L}\d][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}+",
        "",
    ),
    "secret": (
        rf"{SECRET_ASSIGNMENT}(?:{SECRET_VALUE})|(?:{API_KEY_PREFIX})[\w-]{{16,}}+|{JWT_PATTERN}",
        f"{SECRET_ASSIGNMENT}?(?:{API_KEY_PREFIX}|eyJ)?",
    ),
    "iban": (r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7} ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}", ""),
    # Only banking and travel cards (first digit 3 to 6) have lengths other than 16 digits.
    "card": (
        r"\d{16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        "",
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", ""),
    "ipv4": (rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)", ""),
    "ipv6": (
        rf"(?:{HEXTET}:){{7}}{HEXTET}|(?:{HEXTET}:){{2,6}}(?::{HEXTET}){{1,5}}",
        "",
    ),
    "mac": (r"(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}", ""),
    "street": (rf"[1-9]\d{{0,4}}(?: [A-Z][a-z]{{1,30}}+){{1,3}} (?:{STREET_TYPE})", ""),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        r"(?:\+1)?",
    ),
}

NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,40}+(?:-\p{Lu}\p{L}{1,40}+)?"
NOT_AFTER_WORD = r"(?<![\p{L}\d])"
NOT_BEFORE_WORD = r"(?![\p{L}\d])"
ANY_IDENTIFIER = "|".join(pattern for pattern, _ in IDENTIFIER_PATTERNS.values())
GIVEN_NAME = "|".join(FEMALE_NAMES + MALE_NAMES)
TITLE = "|".join(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
TITLE_SEQUENCE = rf"(?:(?:(?:{'|'.join(ABBREVIATED_TITLES)})\.|{TITLE}) ){{1,3}}+"
INTRODUCTION = f"(?iu:{'|'.join(INTRODUCTION_PHRASES)}) (?:{TITLE_SEQUENCE})?"
# Caseless scripts have no capitalisation to mark where a name ends, so match up to three words.
CASELESS_WORD = r"\p{Lo}[\p{Lo}\p{M}]{0,40}+"
NAME_PART = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(NAME_PARTICLES)})[ -]){{0,3}}(?!{TITLE_SEQUENCE}){NAME_WORD}"
PERSON = (
    rf"{NOT_AFTER_WORD}(?:(?=\p{{Lu}})(?:{TITLE_SEQUENCE}|(?:{GIVEN_NAME}) )|{INTRODUCTION})"
    rf"(?:{NAME_PART}(?: {NAME_PART})*+|{CASELESS_WORD}(?: {CASELESS_WORD}){{0,2}})"
)
# Any two adjacent capitalised words: a candidate match for a name detected in another text.
NAME_PAIR = (
    rf"(?=\p{{Lu}}){NOT_AFTER_WORD}(?=({NAME_WORD} {NAME_WORD}){NOT_BEFORE_WORD})"
)
# Feminine suffix of Russian surnames, stripped so that both forms resolve to the same identity.
FEMALE_SURNAME_SUFFIX = "(?<=ов|ев|ин)а$"


def extract_person_names(text: Column) -> Column:
    """Extract distinct names that follow a title or introduction, or start with a given name."""
    return array_distinct(regexp_extract_all(text, lit(PERSON), 0))


def extract_name_pairs(text: Column) -> Column:
    """Extract the distinct pairs of adjacent capitalised words from a text."""
    return array_distinct(regexp_extract_all(text, lit(NAME_PAIR), 1))


def bare_name(person: Column) -> Column:
    """Strip the introduction and titles from a name returned by ``extract_person_names``."""
    return regexp_replace(person, f"^(?:{INTRODUCTION}|{TITLE_SEQUENCE})", "")


def extract_name_words(person_names: Column) -> Column:
    """Split the output of ``extract_person_names`` into one struct per word.

    Each struct has the ``word``, a ``pattern`` matching its occurrences, and its ``role`` (female,
    male or family). ``is_sure`` is false when the role was inferred only from the word's suffix.
    """

    def parse_person(person: Column) -> Column:
        words = regexp_extract_all(
            bare_name(person), lit(f"{NAME_WORD}|{CASELESS_WORD}"), 0
        )
        title_role = when(
            person.rlike(rf"(?:^| )(?:{'|'.join(FEMALE_TITLES)})[. ]"), "female"
        )
        title_role = title_role.when(
            person.rlike(rf"(?:^| )(?:{'|'.join(MALE_TITLES)})[. ]"), "male"
        )
        is_given_name_only = (size(words) == 1) & ~person.rlike(TITLE_SEQUENCE)

        def classify_word(word: Column, index: Column) -> Column:
            is_given_name = (index < size(words) - 1) | is_given_name_only
            lookup_role = when(word.isin(FEMALE_NAMES), "female").when(
                word.isin(MALE_NAMES), "male"
            )
            known_role = coalesce(
                lookup_role, when(is_given_name, title_role).otherwise("family")
            )
            suffix_role = when(
                word.rlike(FEMALE_GIVEN_NAME_SUFFIX), "female"
            ).otherwise("male")
            return struct(
                word.alias("word"),
                when(
                    word.isin(COMMON_WORD_NAMES), _contextual_name_pattern(word, person)
                )
                .otherwise(_standalone_name_pattern(word))
                .alias("pattern"),
                coalesce(known_role, suffix_role).alias("role"),
                known_role.isNotNull().alias("is_sure"),
            )

        return transform(words, classify_word)

    return array_distinct(flatten(transform(person_names, parse_person)))


def build_mention_pattern(text: Column, name_words: Column) -> Column:
    """Build a regex matching any identifier or any word from ``extract_name_words``.

    Returns null in the common case of a text with no name, digit, at sign, colon or equals sign.
    """
    alternatives = concat_ws(
        "|", lit(ANY_IDENTIFIER), sort_array(name_words, asc=False)["pattern"]
    )
    pattern = concat(
        lit(f"{NOT_AFTER_WORD}(?:"), alternatives, lit(f"){NOT_BEFORE_WORD}")
    )
    return when((size(name_words) > 0) | text.rlike(r"[\d@:=]"), pattern)


def with_entities(mentions: DataFrame) -> DataFrame:
    """Add the ``kind``, ``lead`` (prefix), ``body`` and ``identity`` of each ``mention``."""
    mention = col("mention")
    kind = col("kind")
    body = col("body")
    kind_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, (pattern, _) in IDENTIFIER_PATTERNS.items()
    ]
    prefix_cases = [
        when(kind == name, regexp_extract(mention, f"^{prefix_pattern}", 0))
        for name, (_, prefix_pattern) in IDENTIFIER_PATTERNS.items()
        if prefix_pattern
    ]
    identity = (
        when(
            kind.isin("iban", "card", "ssn", "phone"),
            regexp_replace(body, r"[^A-Z\d]", ""),
        )
        .when(kind == "secret", body)
        .when(kind == "street", lower(regexp_replace(body, r" \w+$", "")))
        .when(lower(body).isin([name.lower() for name in FEMALE_NAMES]), lower(body))
        .otherwise(regexp_replace(lower(body), FEMALE_SURNAME_SUFFIX, ""))
    )
    return (
        mentions.withColumn("kind", coalesce(*kind_cases, lit("name")))
        .withColumn("lead", coalesce(*prefix_cases, lit("")))
        .withColumn("body", substr(mention, length("lead") + 1))
        .withColumn("identity", identity)
    )


def _standalone_name_pattern(word: Column) -> Column:
    """Build a regex for a name as written, and in uppercase unless that changes its spelling."""
    return concat_ws("|", word, when(lower(upper(word)) == lower(word), upper(word)))


def _contextual_name_pattern(word: Column, person: Column) -> Column:
    """Build a regex that matches a name only next to a token adjacent to it in ``person``."""
    left_context = regexp_substr(person, concat(lit(r"\S+ (?="), word, lit(")")))
    right_context = regexp_substr(person, concat(lit("(?<="), word, lit(r") \S+")))
    return concat_ws(
        "|",
        lit("(?!)"),
        concat(lit(r"(?<=\Q"), left_context, lit(r"\E)"), word),
        concat(word, lit(r"(?=\Q"), right_context, lit(r"\E)")),
    )
