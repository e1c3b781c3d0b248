-- The records with too few or too many fields.
SELECT source_name, entity, line_no, field_count::INT AS field_count,
    expected_count::INT AS expected_count,
    if(field_count < expected_count, 'padded', 'bad_record') AS action
FROM records WHERE field_count <> expected_count
