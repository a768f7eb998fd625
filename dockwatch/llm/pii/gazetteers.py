"""Word lists used by the labelers. Entries are matched in lowercase unless they are capitalized here."""

# Common given names in English, French, German and Spanish that aren't everyday words.
GIVEN_NAMES = frozenset("""
    alejandro alice amanda andreas andrew angela anna anthony antoine antonio barbara bob brian camille carlos carmen
    catherine charles christine christopher daniel david edward elena elizabeth emily emma francisco françois george
    hannah hans helga isabel isabelle jacques james jane javier jean jennifer jessica john jorge joseph josé juan julia
    jürgen karen kevin klaus laura linda lisa lucía luis lukas manuel margaret maria maría marie mary matthew michael
    michel miguel monika nancy nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard
    robert sabine sandra sarah sofia sophie stefan steven susan thomas ursula william wolfgang
    """.split())

# Titles that precede a name.
HONORIFICS = (
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
)

# Words that mark a sequence of capitalized words as a place or an organization.
PLACE_WORDS = frozenset(
    "bank city company east inc lake ltd new north saint san south the united university west".split()
)

STREET_WORDS = (
    "avenue",
    "ave",
    "boulevard",
    "blvd",
    "court",
    "drive",
    "lane",
    "place",
    "road",
    "rd",
    "street",
    "st",
)

TOP_LEVEL_DOMAINS = frozenset(
    "at be ca ch co com de edu es eu fr gov info io it net nl org uk us".split()
)

# The leading digits of the major card networks.
CARD_PREFIXES = tuple(
    "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
)

# Countries whose bank accounts have an IBAN.
IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE".split()
)

# The published prefixes of common access keys.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# North American toll-free codes, which belong to businesses.
TOLL_FREE_CODES = ("800", "833", "844", "855", "866", "877", "888")

# Context words that indicate each kind of PII.
POSITIVE_CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client host ip ipv6 login server".split()),
    "card": frozenset(
        "amex card carte credit debit karte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell contact fax mobile phone tel telefon telephone teléfono téléphone tél".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank compte cuenta iban konto transfer".split()),
    "secret": frozenset("apikey bearer credential key password secret token".split()),
    "address": frozenset("address deliver home lives living resides ship".split()),
    "name": frozenset(
        "customer dear name named patient regards signed sincerely".split()
    ),
}

# Context words that indicate a non-personal identifier.
NEGATIVE_CUES = frozenset(
    "build checksum commit hash invoice isbn md5 order serial sha1 sha256 sku tracking version".split()
)
