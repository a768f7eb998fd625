-- uses: message_documents
SELECT message_id, city, CAST(len(items) AS INTEGER) AS stations FROM message_documents
