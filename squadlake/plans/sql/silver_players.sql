-- Everything but the processing time.
SELECT * EXCLUDE (doc_id, group_index, member_index) FROM kept_members
