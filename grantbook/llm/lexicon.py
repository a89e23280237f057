"""Lowercase word lists for English, German, French and Spanish."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries, by language.
STOP_WORDS = frozenset("""
    a about after all also an and any are as at be because been before but by can could did do does
    each for from had has have he her his how i if in into is it its many more much no not of on or
    our she so some than that the their them then there these they this to was we were what when
    where which who why will with would you your

    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er
    es für hat ich im in ist mit nach nicht noch nur oder sich sie sind um und vom von war was wenn
    werden wie wir wird zu zum zur

    à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne
    nous on ou par pas plus pour que qui sa se ses si son sont sur un une vous

    al como con de del el ella en es esta este fue ha la las le lo los más no o para pero por que se
    si sin sobre son su sus un una y ya
    """.split())

# English numbers written as words.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
    """.split())

# Units that can follow a number: length, mass, volume, time, speed, currency and others.
UNITS = frozenset("""
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yd yard yards mi mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months
    year years
    mph kph knots
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees volt volts watt watts kw kwh joule joules calories hz kb mb gb tb
    """.split())
