SELECT * FROM clean_patents WHERE year = 2020
