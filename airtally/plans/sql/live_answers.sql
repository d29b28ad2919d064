SELECT * FROM ${published_answers}
