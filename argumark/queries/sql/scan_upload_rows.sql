WITH @checked_uploads
SELECT * FROM upload_records
