"""Curated word lists for toxicity scoring, in English, German, French and Spanish."""

# Seed terms for the insult lexicon. Labelled examples can extend or override them.
INSULTS = """
    arsehole asshole assholes bastard bastards bitch bitches clown cretin dimwit disgusting
    dumbass fucker halfwit idiot idiotic idiots imbecile jerk loser losers moron moronic morons
    nitwit pathetic scum scumbag shithead stupid trash vermin worthless
    abschaum arschloch dummkopf mistkerl schwachkopf trottel versager vollidiot
    abruti connard connasse crétin imbécile salaud salope
    cabrón escoria estúpido gilipollas idiota imbécil pendejo
""".split()

# Words indicating that nearby terms are directed at the reader.
SECOND_PERSON_WORDS = frozenset("""
    you you're you’re your yourself youre u ur
    dich dir dein deine euch
    toi tu vous espèce
    eres tú usted vosotros
    """.split())

# Words indicating that a term is being quoted or discussed rather than used directly.
REPORTED_SPEECH_WORDS = frozenset("""
    called calling insult insults phrase quote quoted quoting said says slur term word words wrote
    beschimpfte nannte sagte schimpfwort wort zitat
    citation dit insulte mot traité
    dijo insulto llamó palabra
    """.split())

QUOTATION_MARKS = "\"'“”„‘’«»"

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
