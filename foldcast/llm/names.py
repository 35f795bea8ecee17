"""Common personal names by script and gender, plus letters and suffixes for synthetic names."""

from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, GIVEN, SURNAME)

# Matches a capitalised word such as Smith, O'Neil or Roth-Berg.
NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Mme Madame Sra Señora".split(), FEMALE),
    **dict.fromkeys("Mr Herr Herrn Monsieur Sr Señor".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), GIVEN),
}


@dataclass(frozen=True)
class NameLexicon:
    """Name data for one script. The three dictionaries are keyed by gender."""

    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    surname_endings: dict[str, list[str]]
    consonants: str
    vowels: str


def _split_names_by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {FEMALE: female.split(), MALE: male.split()}


# Common given names (excluding those that are also ordinary words) and typical name suffixes.
NAME_LEXICONS = {
    "LATIN": NameLexicon(
        _split_names_by_gender(
            """alice anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma
            françoise hannah helen isabel isabelle jane jennifer jessica julia karen katharina laura
            linda lucía margaret maria maría marie mary monika nathalie olivia patricia petra priya
            sabine sarah sofía sophie susan""",
            """ahmed alejandro andreas andrew antoine antonio carlos charles christopher daniel
            david françois george hans jacques james javier john josé joseph juan jürgen klaus luis
            manuel matthew michael miguel mohammed nicolas paul pedro peter philippe pierre richard
            robert stefan thomas william wolfgang""",
        ),
        _split_names_by_gender(
            "lia na ra lina bella nette ssa", "mon rik dor nald mund rio bert"
        ),
        _split_names_by_gender(
            "son ley ford mann berg mont rez", "son ley ford mann berg mont rez"
        ),
        "bdfgklmnprstv",
        "aeiou",
    ),
    "CYRILLIC": NameLexicon(
        _split_names_by_gender(
            "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
            "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        ),
        _split_names_by_gender("лина слава мила рия", "слав мир дий вей"),
        _split_names_by_gender("нова рева лина вская", "нов рев лин вский"),
        "бвгдклмнпрст",
        "аеиоу",
    ),
    "GREEK": NameLexicon(
        _split_names_by_gender(
            "αικατερίνη βασιλική δήμητρα ειρήνη ελένη μαρία σοφία",
            "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        ),
        _split_names_by_gender("νίκη ρία λένη", "νίκος λάος τέλης"),
        _split_names_by_gender("πούλου δάκη νίδου", "πουλος δάκης νίδης"),
        "βγδκλμνπρτ",
        "αειο",
    ),
}

GENDER_BY_NAME = {
    name: gender
    for lexicon in NAME_LEXICONS.values()
    for gender, names in lexicon.given_names.items()
    for name in names
}
