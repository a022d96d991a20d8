WITH
-- include parts/delivered_lines
SELECT file_id, line_no, sepal_length::DOUBLE AS sepal_length, sepal_width::DOUBLE AS sepal_width,
       petal_length::DOUBLE AS petal_length, petal_width::DOUBLE AS petal_width, species
FROM delivered_lines WHERE reason IS NULL
