-- uses: schedule_documents, schedule_entries
SELECT * FROM schedule_entries WHERE fetch_id IN (SELECT fetch_id FROM schedule_documents)
