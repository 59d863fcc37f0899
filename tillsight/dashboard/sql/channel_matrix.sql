SELECT * FROM class_columns
