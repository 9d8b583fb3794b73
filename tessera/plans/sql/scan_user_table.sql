SELECT user_id, age, gender, occupation, zip_code FROM user_rows
