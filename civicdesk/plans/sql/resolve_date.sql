SELECT _id, date FROM harmonized_documents
