SELECT DISTINCT group_id FROM prepared_messages WHERE environment = 'PROD'
