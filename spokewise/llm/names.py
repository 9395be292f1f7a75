"""Reference data for detecting person and street names and generating surrogates."""

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret
        Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andrew Anthony Carlos Charles Christopher Daniel David François George Hans
        Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Lukas Matthew
        Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Steven Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name, keyed by implied gender.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа".split(),
    "male": "Herr Monsieur Mr Señor Sr Господин".split(),
    "unknown": "Dr Prof".split(),
}

# Phrases that precede a person's name, matched case-insensitively.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "first name:",
    "last name:",
    "surname:",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)

# Street suffixes used in English addresses.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()

# Consonants and vowels used to generate surrogate names, by script.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρστ", "αειο"),
}

# Suffixes for surrogate names. Latin-script surnames are not gendered, so they use "unknown".
NAME_SUFFIXES = {
    "Latin": {"female": "na", "male": "no", "unknown": "son"},
    "Cyrillic": {"female": "нова", "male": "нов", "unknown": "нко"},
    "Greek": {"female": "ρίδου", "male": "ρίδης", "unknown": "ρόγλου"},
}

# Suffix patterns that indicate gender in Cyrillic and Greek surnames.
GENDERED_SUFFIX_PATTERNS = {
    "female": "(?:ова|ева|ёва|ина|ая|ου|η|ή|α|ά)$",
    "male": "(?:ов|ев|ёв|ин|ий|ой|ый|ς)$",
}
