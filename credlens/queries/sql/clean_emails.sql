SELECT id, record_id, email_clean FROM cleaned_emails
