"""Generate synthetic annotated sentences for training a PII detector without labeled data.

Each sentence contains one value, generated from a mask, between a prefix and a suffix. PII values
are annotated. Hard negatives (non-PII values in a similar format) are not, and they also appear
after the cue words that suggest PII. No value comes from a real person.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The alphabet for each mask placeholder. All other mask characters are literals.
_MASK_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~~ ",
    "~~ ~~~~~~~, ",
    "^~~~~~. ",
    "it is ",
    "~~~~~: ",
    "~~~~ ~~~~~.\n",
)
_NUMERIC_PREFIXES = ("~~~ ##.##.#.### ", "~~~~ !#### ")
_SUFFIXES = (
    "",
    ".",
    " ~~~ ~~~~~.",
    ", ~~~~ ~~",
    "\n^~~~ ~~~",
    " ~~~~~~~ ~~ ~~~",
    '" ~~~~',
)
_SUFFIXES_WITH_NUMBER = (*_SUFFIXES, *_SUFFIXES, " !#### ~~~~")
_ORDER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking number ",
    "serial: ",
    "SKU ",
    "ticket ",
    "reference ",
)
_CHECKSUM_PREFIXES = ("commit ", "sha1: ", "md5 ", 'checksum = "', "digest ", "build ")
_PHONE_PREFIXES = (
    *(
        "call ",
        "Tel. ",
        "phone: ",
        "Fax ",
        "my mobile is ",
        "Telefon ",
        "dial ",
        "Cell: ",
    ),
    *("ring us on ", "call me at ", "phone number ", "Hotline ", "reach her on "),
    *("her number is ", "SMS to ", "text me at "),
)
_CARD_PREFIXES = ("card ", "Visa ", "credit card number: ", "paid by debit card ")
_SECRET_PREFIXES = (
    'token = "',
    "api_key: ",
    "password=",
    "Bearer ",
    "secret ",
    'AUTH_TOKEN="',
)
_NATIONAL_ID_PREFIXES = ("SSN ", "ssn: ", "social security number ", "taxpayer id ")
_IP_ADDRESS_PREFIXES = ("client ", "IP address ", "from ", "host: ")
# Prefixes that mention a PII-related topic but introduce an unrelated value.
_TOPICS = (
    "the call",
    "mobile",
    "phone",
    "a ring",
    "card",
    "credit",
    "security",
    "server",
    "key",
)
_TOPIC_MENTION_PREFIXES = tuple(
    f"{x} {y}" for x in _TOPICS for y in ("~~~~~ in ", "~~~~ ~~~~ ", "~~~~ of ")
)
_NON_PII_PREFIXES = (*_NEUTRAL_PREFIXES * 3, *_TOPIC_MENTION_PREFIXES)
_MIXED_PREFIXES = (
    *_NON_PII_PREFIXES,
    *_PHONE_PREFIXES,
    *_CARD_PREFIXES,
    *_NATIONAL_ID_PREFIXES,
    *_IP_ADDRESS_PREFIXES,
)
_HEX_MASKS = ("%" * 32, "%" * 40, "%" * 64)
_IDENTIFIER_MASKS = (
    *("~~~~/20##/~~~~~-~~~-~~~~~", "~~~~~_~~~~~~_v#_~~~~", "^~~~~^~~~~~##^~~~~~~"),
    *("~~~~~~~_~~~~~_~~~~_#", "~~~~_~~_~~~~~~~~_~~~~~##", "~~~~-~~~~~~-~~~~~-20##"),
)

# Tuples of (kind, value masks, prefixes). The kind is None for hard negatives.
_EXAMPLE_FAMILIES = (
    (
        "email",
        (
            "~~~~.~~~~~@~~~~.~~~",
            "~~~~~.##@~~~~#.~~~~~~.~~~",
            "~~é~~@~~~ü~.~~",
            "~~~~ @ ~~~~~.~~~",
        ),
        (*_NEUTRAL_PREFIXES, "mail ", "contact: "),
    ),
    (
        "email",
        (
            "~~~~ [at] ~~~~~ [dot] ~~~",
            "~~~.~~~~(at)~~~~.~~",
            "~~~~## (at) ~~~~~~ (dot) ~~~",
        ),
        (*_NEUTRAL_PREFIXES, "write to "),
    ),
    (
        None,
        ("~~~~~@#.##.#", "~~~-~~~@##.#.#", "## @ #.##", "~~~~ @ ##.##"),
        _NEUTRAL_PREFIXES,
    ),
    (
        "ip",
        ("2%%%" + ":%%%%" * 7, "2%%%:%%%::%%%%:%%%", "fe80::%%%%", "2%%%:%%::#"),
        (*_NEUTRAL_PREFIXES, *_IP_ADDRESS_PREFIXES),
    ),
    (None, ("1#:3#:4#", "#:2#:5#", "#:#:#", "0#:1#:2#:###"), ("at ", *_MIXED_PREFIXES)),
    (None, (":".join(["%%"] * 6), "0#:" + ":".join(["%%"] * 5)), _MIXED_PREFIXES),
    (
        None,
        ("~[#::#]", "~~~[::#]", "~[##:###:#]", "%::%", "%%::%%%", "::add"),
        _MIXED_PREFIXES,
    ),
    (
        "card",
        (
            "4### #### #### ####",
            "52## #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ),
        (*_NEUTRAL_PREFIXES, *_CARD_PREFIXES),
    ),
    (
        "card",
        ("################", "!### #### #### ####", "!###-####-####-####"),
        _CARD_PREFIXES,
    ),
    (
        None,
        (*(f"{n}### #### #### ####" for n in "1789"), "!#00 !#00 !#50 !#00"),
        _NON_PII_PREFIXES,
    ),
    ("card", ("################",), (*_NEUTRAL_PREFIXES, *_NUMERIC_PREFIXES)),
    (
        "card",
        ("3##############", "4############", "!###.####.####.####"),
        _CARD_PREFIXES,
    ),
    (
        None,
        ("################", "####-####-####-####", "#############", "#" * 18),
        _ORDER_PREFIXES,
    ),
    (
        None,
        ("1############", "978##########", "#" * 14, "#" * 19, "#." + "#" * 16),
        _NON_PII_PREFIXES,
    ),
    (
        None,
        ("20## 20## 20## 20##", "19## 19## 20## 20##", "18##-19##-19##-20##"),
        _MIXED_PREFIXES,
    ),
    (
        "phone",
        (
            "+1 (!##) !##-####",
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "+## ### ### ####",
        ),
        (*_NEUTRAL_PREFIXES, *_NUMERIC_PREFIXES, *_PHONE_PREFIXES),
    ),
    (
        "phone",
        ("+# (###) ###-####", "(0##) #### ####", "0# ## ## ## ##"),
        _NEUTRAL_PREFIXES,
    ),
    (
        "phone",
        ("07### ######", "01## #######", "0## #### ####", "0### ### ####"),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ("!00 !00 1#00", "1#0 !50 !#00", "!50-!00 !000", "1## 1## 1###"),
        _NON_PII_PREFIXES,
    ),
    (
        "phone",
        ("!#########", "0### ######", "!##-####", "0##########"),
        _PHONE_PREFIXES,
    ),
    (
        "phone",
        ("0##/#######", "### ### ###", "0#### ######", "0## #### ####"),
        _PHONE_PREFIXES,
    ),
    (
        "phone",
        ("0### ### ####", "0### ### ###", "(0#) #### ####", "0# ## ## ## ##"),
        _PHONE_PREFIXES,
    ),
    (
        None,
        ("20##-0#-1#", "1#.0#.20##", "0#/2#/19##", "20##0#1#", "20##-1#-0# 1#:3#"),
        _MIXED_PREFIXES,
    ),
    (
        None,
        ("19##-20##", "20##/##", "19## 19## 20##", "20##-0#-2#", "0#.1#.20##"),
        _MIXED_PREFIXES,
    ),
    (None, ("19##-20##", "20##-0#-2#", "0#.1#.20##", "1#/0#/20##"), _PHONE_PREFIXES),
    (
        None,
        ("!# ### ###", "!##.###.###", "!## ### ###", "!####.##", "##.######"),
        _NON_PII_PREFIXES,
    ),
    (
        None,
        ("!# ## ## ##", "!##-###", "!###-####", "!## !## !## !##"),
        _NON_PII_PREFIXES,
    ),
    (
        None,
        ("!#####", "!#######", "!########", "!#########", "!###########"),
        _NON_PII_PREFIXES,
    ),
    (
        None,
        ("!##-!##-####", "!#########", "###-##-####", "#########", "978-#-###-#####-#"),
        _ORDER_PREFIXES,
    ),
    ("national_id", ("###-##-####",), (*_NEUTRAL_PREFIXES, *_NATIONAL_ID_PREFIXES)),
    ("national_id", ("#########", "### ## ####"), _NATIONAL_ID_PREFIXES),
    (None, ("#####-####",), (*_NEUTRAL_PREFIXES, "^~~~~~, ^^ ", "postal code ")),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "ES" + "#" * 22,
            "NL## ^^^^ #### #### ##",
            "FR" + "#" * 25,
        ),
        (*_NEUTRAL_PREFIXES, "IBAN ", "bank account "),
    ),
    (
        "iban",
        ("BE## #### #### ####", "NO" + "#" * 13),
        (*_NEUTRAL_PREFIXES, "IBAN ", "bank account "),
    ),
    (
        None,
        ("^^##########", "^^##^^^^####", "^^###########"),
        (*_NEUTRAL_PREFIXES, *_ORDER_PREFIXES),
    ),
    (
        None,
        ("W^## ^^^^ #### ####", "Z^##^^^^########", "Z^## #### ^^^^"),
        (*_NEUTRAL_PREFIXES, *_ORDER_PREFIXES),
    ),
    (
        "secret",
        (*_HEX_MASKS, "#" + "*" * 19, "#" + "*" * 31, "*" * 43 + "#"),
        _SECRET_PREFIXES,
    ),
    (
        "secret",
        (
            "AKIA^^#^^^^#^^^^^^#^",
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-####-" + "*" * 20,
        ),
        (*_NEUTRAL_PREFIXES, *_SECRET_PREFIXES),
    ),
    (
        None,
        (*_HEX_MASKS, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
        (*_NEUTRAL_PREFIXES, *_CHECKSUM_PREFIXES),
    ),
    (
        None,
        _IDENTIFIER_MASKS,
        (*_NEUTRAL_PREFIXES, "sort key ", "the token is ", "key: ", "auth "),
    ),
    (
        "secret",
        ("~~~~~~~~##~~~~~~~#", "^~~~~~^~~~~~^~~~####"),
        ("password: ", "passwd="),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and annotated ``spans``, deterministically for a given seed.

    Sentences with the same prefix and value mask share a ``family``.
    """

    def random_index(n_choices: Column, *salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salts), n_choices).cast("int")

    def fill_random_mask(masks: Column, part_name: str) -> Column:
        alphabets = F.create_map(
            *[F.lit(x) for pair in _MASK_ALPHABETS.items() for x in pair]
        )

        def sample_char(mask_char: Column, index: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, mask_char), mask_char)
            return F.substring(
                alphabet,
                random_index(F.length(alphabet), F.lit(part_name), index) + 1,
                1,
            )

        mask = masks[random_index(F.size(masks), F.lit(part_name))]
        mask_chars = F.regexp_extract_all(mask, F.lit("(?s)."), 0)
        text = F.array_join(F.transform(mask_chars, sample_char), "")
        return F.struct(mask.alias("mask"), text.alias("text")).alias(part_name)

    def get_family_choices(choices_by_family: Sequence[Sequence[str]]) -> Column:
        family_index = (F.col("id") % len(choices_by_family)).cast("int")
        return F.split(
            F.array(*[F.lit("|".join(choices)) for choices in choices_by_family])[
                family_index
            ],
            r"\|",
        )

    kinds, masks, prefixes = zip(*_EXAMPLE_FAMILIES)
    parts_df = spark.range(n_examples).select(
        get_family_choices([[kind or ""] for kind in kinds])[0].alias("kind"),
        fill_random_mask(get_family_choices(prefixes), "lead"),
        fill_random_mask(get_family_choices(masks), "value"),
        fill_random_mask(get_family_choices([_SUFFIXES_WITH_NUMBER]), "tail"),
    )
    start = F.length("lead.text")
    end = F.length("lead.text") + F.length("value.text")
    spans = F.array(F.struct("kind", start.alias("start"), end.alias("end")))
    pii_spans = F.filter(spans, lambda span: span["kind"] != "").alias("spans")
    text = F.concat("lead.text", "value.text", "tail.text").alias("text")
    return parts_df.select(
        text, pii_spans, F.concat("lead.mask", "value.mask").alias("family")
    )
