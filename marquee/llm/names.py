"""Given and family names that replace others, by script and gender, and the titles that announce a name."""

# Titles before a name, with the gender that they tell.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Sir": "m", "Madam": "f",
    "Herr": "m", "Herrn": "m", "Frau": "f",
    "Monsieur": "m", "Madame": "f", "Mademoiselle": "f", "Mme": "f", "Mlle": "f",
    "Señor": "m", "Señora": "f", "Señorita": "f", "Sr": "m", "Sra": "f", "Srta": "f",
    "Dr": "n", "Prof": "n",
    "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f",
}

# Small words between a given and a family name; surrogates keep them.
PARTICLES = "af al bin da de del della den der di dos du el la le los ten ter van von y zu".split()

GIVEN = {
    ("latin", "m"): "Adam Albert Anton Arthur Bruno Carl Daniel David Edgar Emil Felix Frank Georg Hugo Ivan Jacob Jonas Julius Leon Lucas Martin Max Milan Oscar Otto Paul Peter Robert Samuel Simon Theo Thomas Victor Walter".split(),
    ("latin", "f"): "Ada Alice Anna Bella Carla Clara Diana Edith Elena Ella Emma Eva Flora Greta Hanna Helen Ida Irene Iris Jana Julia Laura Lena Lucia Maria Marta Mila Nina Nora Olga Paula Rosa Sara Sofia Vera".split(),
    ("cyrillic", "m"): "Алексей Андрей Антон Борис Виктор Георгий Денис Иван Игорь Кирилл Максим Михаил Николай Олег Павел Пётр Роман Сергей Фёдор Юрий".split(),
    ("cyrillic", "f"): "Алла Анна Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лариса Мария Нина Ольга Полина Раиса Софья Тамара Ульяна Юлия".split(),
    ("greek", "m"): "Αλέξης Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Πέτρος Σταύρος Χρήστος".split(),
    ("greek", "f"): "Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Ζωή Κατερίνα Μαρία Νίκη Σοφία Φωτεινή Χριστίνα".split(),
}

# Beginnings and ends of family names; each beginning goes with each end.
FAMILY = {
    "latin": ("Al Ar Bar Bel Ber Bor Bran Cal Cor Dal Dor El Fal Fen Gar Gol Hal Har Hol Kel Kor Lan Lin Mar Mel Mor Nor Or Pel Ral Ros Sal Sel Tal Tor Val Ver Wal Wen Zel".split(), "man berg dorf field son ton well wick er in ow ard mont ley den sen ström ville".split()),
    "cyrillic": ("Бел Бор Вол Гор Дор Зим Кар Кол Лав Лос Мор Нов Пав Пет Руд Сав Сок Тих Фил Чер".split(), "ов ев ин енко ович ский".split()),
    "greek": ("Αλεξ Ανδρ Γεωργ Δημητρ Ιωανν Κωστ Μιχ Νικολ Παπ Πετρ Σταυρ Χριστ".split(), "όπουλος άκης ίδης ίου άς ούλης".split()),
}
