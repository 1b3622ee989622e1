SELECT * FROM parsed_texts WHERE topic = 'test2' AND status = 'record' AND date <> ''
